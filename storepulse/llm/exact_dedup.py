"""Exact deduplication: counting quotient filters find duplicate fingerprints, and only their texts are compared."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storepulse.functions.nulls import null_to_empty
from storepulse.llm.blocks import is_run_start
from storepulse.llm.corpus import (
    group_by_shard,
    document_key,
    lookup_documents,
    compute_shard_count,
    stored,
)
from storepulse.llm.quotient_filter import FILTER_FIELDS, QuotientFilter
from storepulse.operators.joins import lookup
from storepulse.operators.kernels import rebatch

FINGERPRINTS_PER_FILTER = 1 << 21


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 63) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``document_key`` for each row.

    Rows with byte-identical texts form a group; null and empty texts share one group. Exactly one row per group is
    kept: the one with the largest id (null sorts lowest), or a single copy of it if that row is duplicated.
    Lowering ``fingerprint_bits`` shrinks the filters and causes more text comparisons, without changing the result.
    """
    fingerprint = F.shiftrightunsigned(F.xxhash64("text"), 64 - fingerprint_bits)
    rows = docs.select("doc_id", null_to_empty("text").alias("text")).withColumn(
        "fingerprint", fingerprint
    )
    sha256 = F.sha2("text", 256).alias("text_sha256")
    fingerprints = stored(rows.select("doc_id", "fingerprint", sha256))
    duplicate_fingerprints = stored(find_duplicate_fingerprints(fingerprints))

    unique_rows = fingerprints.join(
        duplicate_fingerprints, "fingerprint", "left_anti"
    ).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    verified_rows = _verify_duplicates_by_text(
        rows.join(duplicate_fingerprints, "fingerprint")
    ).select("*", sha256)
    key = document_key(F.unhex(F.substring("text_sha256", 1, 32)))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", key]
    return unique_rows.select(*columns).unionByName(verified_rows.select(*columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the input rows that ``exact_duplicates`` marks as kept, unchanged."""
    return lookup_documents(docs, exact_duplicates(docs).where("kept")).select(
        "document.*"
    )


def find_duplicate_fingerprints(
    df: DataFrame, filter_size: int = FINGERPRINTS_PER_FILTER
) -> DataFrame:
    """Return every ``fingerprint`` that occurs more than once in ``df``, which should already be materialized.

    Each partition counts its fingerprints in one filter per shard, and the filters are then merged by shard. A text
    with billions of copies takes one slot per partition, and a merged filter has at most about ``filter_size`` slots.
    """
    n_shards = compute_shard_count(df.sparkSession, df.count(), filter_size)
    schema = StructType.fromDDL(f"shard int, {FILTER_FIELDS}")
    arrow_schema = to_arrow_schema(schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, filter_size):
            local_keys, shard_ids = np.divmod(block["fingerprint"].to_numpy(), n_shards)
            order = np.argsort(shard_ids)
            filters = [
                {
                    "shard": shard_ids[rows[0]],
                    **QuotientFilter.build(
                        local_keys[rows], np.ones_like(rows)
                    )._asdict(),
                }
                for rows in np.split(
                    order, np.flatnonzero(is_run_start(shard_ids[order]))[1:]
                )
            ]
            yield pa.RecordBatch.from_pylist(filters, arrow_schema)

    def merge(filters: pa.Table) -> pa.Table:
        partial_filters = (
            QuotientFilter(**row) for row in filters.drop_columns("shard").to_pylist()
        )
        local_keys, counts = QuotientFilter.merge(partial_filters).items()
        return pa.table(
            {
                "fingerprint": local_keys[counts > 1] * n_shards
                + filters["shard"][0].as_py()
            }
        )

    return group_by_shard(
        df.select("fingerprint").mapInArrow(build, schema)
    ).applyInArrow(merge, "fingerprint long")


def _verify_duplicates_by_text(candidates: DataFrame) -> DataFrame:
    """Group candidates by full text. Duplicates are aggregated map-side, and the join back handles skewed texts."""
    indexed = stored(candidates.withColumn("row", F.monotonically_increasing_id()))
    groups = indexed.groupBy("fingerprint", "text").agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return lookup(indexed, groups, ["fingerprint", "text"]).withColumns(
        {"keep_id": F.col("keeper.doc_id"), "kept": F.col("row") == F.col("keeper.row")}
    )
