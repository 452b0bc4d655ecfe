"""Approximate reports built on mergeable sketches, whose size is independent of a group's row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import minute_of, minute_to_timestamp
from storepulse.functions.nulls import filled, null_to_unknown
from storepulse.functions.text import search_term
from storepulse.operators.joins import lookup
from storepulse.operators.snapshots import get_latest_products
from storepulse.settings import INTENT_WINDOW_MINUTES, SEARCH
from storepulse.workspace import materialize, get_shuffle_partitions

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_AUDIENCE_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_category_audience(clicks: DataFrame) -> DataFrame:
    """Count clicks and estimate distinct users per category and sliding window.

    Each click is added to a single per-minute sketch, and those sketches are merged into windows.
    """
    minute = F.col("minute")
    per_minute = (
        clicks.where(filled("userid", "ts", "category"))
        .groupBy(minute_of(F.col("ts")).alias("minute"), "category")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("userid", _AUDIENCE_PRECISION).alias("users"),
        )
    )
    windows = per_minute.withColumn(
        "end_minute", F.explode(F.sequence(minute + 1, minute + INTENT_WINDOW_MINUTES))
    )
    # Union the sketch with itself so the estimate depends only on the registers, not on the order of the clicks.
    user_sketch = F.hll_union(F.hll_union_agg("users"), F.hll_union_agg("users"))
    return windows.groupBy(
        minute_to_timestamp(F.col("end_minute")).alias("window_end"), "category"
    ).agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(user_sketch).alias("approx_users"),
    )


def estimate_order_price_quantiles(
    carts: DataFrame,
    inventory: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate order price percentiles per category."""
    priced_orders = carts.where(filled("price")).select("productid", "price")
    orders_with_category = lookup(
        priced_orders, get_latest_products(inventory, "category"), ["productid"]
    )
    quantiles = orders_with_category.groupBy(
        null_to_unknown("category").alias("category")
    ).agg(
        F.count("*").alias("orders"),
        F.percentile_approx(
            "price",
            [percentile / 100 for percentile in percentiles],
            _QUANTILE_ACCURACY,
        ).alias("price"),
    )
    percentile_prices = F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "price")
    return quantiles.select("category", "orders", F.inline(percentile_prices)).select(
        "category", "percent", "orders", "price"
    )


def estimate_frequent_searches(
    clicks: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return every search term with a relative frequency of at least ``min_support``, and none below half of it.

    A frequent-items sketch that tracks n terms overcounts by less than 3.5 / n of its input, so the long tail of
    rare terms never has to be shuffled. Terms are hashed into sqrt(shuffle partitions) shards (at least 32), which
    balances the number of sketches each task emits against the parallelism of the merge.
    """
    searches = clicks.where(
        (F.col("event_type") == SEARCH) & F.col("query").rlike(r"[^ \t\r\n]")
    )
    terms = searches.select(search_term(F.col("query")).alias("term"))
    top_terms = F.call_function(
        "approx_top_k",
        F.col("term"),
        F.lit(round(2 / min_support)),
        F.lit(round(16 / min_support)),
    )
    num_shards = max(32, math.isqrt(get_shuffle_partitions(clicks.sparkSession)))
    shards = terms.groupBy(F.pmod(F.hash("term"), F.lit(num_shards)).alias("shard"))
    shard_summaries = materialize(
        shards.agg(F.count("*").alias("searches"), top_terms.alias("leaders"))
    )
    term_counts = shard_summaries.select(F.inline("leaders")).select(
        F.col("item").alias("term"),
        F.col("count").alias("approx_searches"),
        shard_summaries.agg(F.sum("searches")).scalar().alias("total_searches"),
    )
    return term_counts.where(
        F.col("approx_searches") >= 0.75 * min_support * F.col("total_searches")
    )
