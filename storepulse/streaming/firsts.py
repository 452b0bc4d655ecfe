"""Streaming deduplication that keeps the first row per key, ordered by log offset.

``dropDuplicates`` keeps an arbitrary row within a batch and sends every duplicate of a hot key to one task. This module
uses an aggregation to find each new key's minimum offset, so the state stores that offset rather than the full row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.nulls import filled
from storepulse.operators.frames import union_by_name


def mark_first_occurrences(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Return the input rows plus a marker row for the first occurrence of each key that is new in a batch.

    Run the query in update mode and pass each batch to ``keep_firsts``. Rows with a null key count as first occurrences.
    """
    id_columns = list(dict.fromkeys([*keys, "log_offset"]))
    payload = F.struct(*stream_df.drop(*id_columns).columns)
    records_df = stream_df.select(
        *id_columns, payload.alias("rest"), (~filled(*keys)).alias("is_first")
    )
    # In a streaming query, current_timestamp() is the batch timestamp, which is checkpointed and stable across replays.
    keyed_df = stream_df.where(filled(*keys)).withColumn(
        "batch_time", F.current_timestamp()
    )
    markers_df = keyed_df.groupBy(*keys).agg(
        F.min("log_offset").alias("least"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_first"),
    )
    return union_by_name(
        records_df,
        markers_df.where("is_first")
        .withColumn("log_offset", F.col("least"))
        .drop("least"),
    )


def keep_firsts(batch: DataFrame) -> DataFrame:
    """Return the marked rows in a batch from ``mark_first_occurrences``. Copies of a row are combined before the shuffle."""
    id_columns = batch.drop("rest", "is_first").columns
    merged_df = batch.groupBy(*id_columns).agg(
        F.any_value("rest", True).alias("rest"), F.max("is_first").alias("is_first")
    )
    return merged_df.where("is_first").select(*id_columns, "rest.*")
