"""Check that the skew-handling operators match the equivalent plain window function or join."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storepulse.operators.joins import flag_followed_within, lookup
from storepulse.operators.ordered import (
    running_max,
    running_sum,
    top_k_per_group,
    with_rank,
    with_running,
)
from tests.support import get_final_plan, rows, settings


@pytest.fixture
def skewed(spark, many_partitions):
    """Half of the rows share a hot key and a fifth have a null key, so both groups span several of 13 partitions."""
    key = F.when(F.col("id") % 2 == 0, 5).when(F.col("id") % 5 > 1, F.col("id") % 40)
    value = F.when(F.col("id") % 7 > 0, F.hash("id") % 100)
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        yield spark.range(2000, numPartitions=5).select(
            "id", key.alias("key"), value.alias("value")
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_rank_equals_row_number(skewed, keys):
    order = [F.desc("value"), F.col("id")]
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    assert rows(with_rank(skewed, keys, order, "n")) == rows(expected)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_equal_window_functions(skewed, keys, inclusive):
    value = F.col("value")
    window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    expected = skewed.select(
        "*", F.coalesce(F.sum(value).over(window), F.lit(0)), F.max(value).over(window)
    )
    result = with_running(
        skewed,
        keys,
        ["id"],
        inclusive,
        total=running_sum(value),
        peak=running_max(value),
    )
    assert rows(result) == rows(expected)


def test_top_k_per_group_limits_rows_before_shuffle(skewed):
    plan = get_final_plan(top_k_per_group(skewed, ["key"], ["id"], 3))
    assert "row_number(), 3, Partial" in plan.split("Exchange")[-1]


def test_lookup_enables_aqe_skew_join_against_aggregated_table(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 1000).alias("key")
    fact_df = spark.range(60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(3000).groupBy((F.col("id") % 1000).alias("key")).count()
    with settings(spark, conf):
        assert "skew=true" not in get_final_plan(fact_df.join(lookup_df, "key", "left"))
        assert "skew=true" in get_final_plan(lookup(fact_df, lookup_df, ["key"]))


def test_flag_followed_within_equals_range_join(spark):
    events = spark.range(-40, 120).select(
        (F.col("id") % 2).alias("key"), F.col("id").alias("start")
    )
    followup_rows = [
        (0, -21),
        (0, 0),
        (0, 9),
        (0, 50),
        (1, 10),
        (1, 99),
        (1, 100),
        (1, None),
        (None, 30),
    ]
    followups = spark.createDataFrame(followup_rows, "key long, ts long")
    flagged = flag_followed_within(
        events, followups, ["key"], F.col("start"), 10, "hit"
    )
    for key, start, hit in rows(flagged):
        assert hit == any(
            k == key and ts is not None and start <= ts < start + 10
            for k, ts in followup_rows
        )
