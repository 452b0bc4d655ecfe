"""Join operators that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import floor_div
from storepulse.functions.nulls import filled, null_to_false
from storepulse.operators.ordered import running_max, with_running


def lookup(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a lookup table with one or a few rows per join key.

    Adaptive query execution (AQE) broadcasts the lookup table if its runtime size allows, and otherwise splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle, which is not the case for a table just
    aggregated by the join key. Adding the key hash to the join keys forces a separate shuffle on each side.
    """
    fact_types = dict(facts.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if any(fact_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides, or their hashes would differ"
        )
    key_hash = F.hash(*keys)
    joined = facts.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def as_of(events: DataFrame, versions: DataFrame, key: str, name: str) -> DataFrame:
    """As-of join each event to the version of its key in effect when it was logged, as the struct column ``name``.

    The match is the version with the highest ``log_offset`` whose ``logged_at`` is at or before the event's, or null
    if there is none. Events and versions are unioned into one timeline per key to avoid a many-to-many join.
    """
    payload = [
        column
        for column in versions.columns
        if column not in (key, "logged_at", "log_offset")
    ]
    changes = versions.where(F.col(key).isNotNull()).select(
        key,
        "logged_at",
        "log_offset",
        F.lit(False).alias("_is_event"),
        F.struct("log_offset", *payload).alias("_new"),
    )
    timeline = events.withColumn("_is_event", F.lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    order = ["logged_at", "_is_event", "log_offset"]
    with_version = with_running(
        timeline, [key], order, inclusive=True, **{name: running_max(F.col("_new"))}
    )
    return with_version.where("_is_event").select(*events.columns, name)


def flag_followed_within(
    events: DataFrame,
    follow_ups: DataFrame,
    keys: Sequence[str],
    start: Column,
    window_ms: int,
    name: str,
) -> DataFrame:
    """Add a boolean column ``name``: whether a follow-up with the same keys has ``ts`` in [start, start + window_ms).

    Timestamps are bucketed by ``window_ms``, so each window overlaps at most two adjacent buckets. Only the latest
    follow-up in the first bucket and the earliest in the second need checking, which allows a many-to-one equi-join
    instead of a range join over all pairs per key.
    """
    ts = F.col("ts")
    bucket = floor_div(F.col("ts"), window_ms)
    as_current = F.struct(
        bucket.alias("_bucket"), ts.alias("_own"), F.lit(None).alias("_next")
    )
    as_next = F.struct(
        (bucket - 1).alias("_bucket"), F.lit(None).alias("_own"), ts.alias("_next")
    )
    bucket_bounds = (
        follow_ups.where(filled(*keys, "ts"))
        .select(*keys, F.inline(F.array(as_current, as_next)))
        .groupBy(*keys, "_bucket")
        .agg(F.max("_own").alias("_own"), F.min("_next").alias("_next"))
    )
    joined = lookup(
        events.withColumn("_bucket", floor_div(start, window_ms)),
        bucket_bounds,
        [*keys, "_bucket"],
    )
    has_follow_up = (F.col("_own") >= start) | (F.col("_next") - start < window_ms)
    return joined.select(*events.columns, null_to_false(has_follow_up).alias(name))
