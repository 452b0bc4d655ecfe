"""Shared Spark helpers for the corpus operators: document keys, block-wise UDFs, materialization and sharding."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_empty
from storepulse.llm.blocks import BLOCK_BYTES, iter_block_slices
from storepulse.operators.joins import lookup
from storepulse.operators.ordered import top_k_per_group
from storepulse.workspace import materialize, get_shuffle_partitions

# Maps a block of texts to one value per text.
BlockFunction = Callable[[pa.Array], pa.Array]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 128 bits of a text's SHA-256, used as a join key in place of the text."""
    return F.substring(F.unhex(F.sha2(null_to_empty(text), 256)), 1, 16)


def document_key(digest: Column | None = None) -> Column:
    """Return a null-safe key that is equal for rows with the same ``doc_id`` and text."""
    doc_id = null_to_empty(F.col("doc_id").cast("string")).cast("binary")
    return F.concat(text_digest() if digest is None else digest, doc_id).alias(
        "document_key"
    )


def lookup_documents(
    docs: DataFrame, keys_df: DataFrame, has_hot_key: bool = False
) -> DataFrame:
    """Join each row of ``keys_df`` to one row of ``docs`` on ``document_key``, adding it as the struct ``document``.

    Duplicate rows are dropped map-side. Handling a hot key in ``keys_df`` requires a second shuffle of the texts.
    """
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    keyed = docs.select(
        document_key(), metadata_json.alias("rest"), F.struct("*").alias("document")
    )
    deduped = top_k_per_group(keyed, ["document_key"], ["rest"], 1).select(
        "document_key", "document"
    )
    return (
        lookup(keys_df, deduped, ["document_key"], "inner")
        if has_hot_key
        else keys_df.join(deduped, "document_key")
    )


def map_text_blocks(
    fn_factory: Callable[[], BlockFunction],
    result_type: str,
    *columns: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute a column from ``text`` and any additional ``columns``, one size-bounded block of texts at a time.

    ``fn_factory`` is called once per task, so the function it returns can hold a model or a cache. Invalid UTF-8
    bytes are replaced with U+FFFD before that function is called.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = None
        for batch in batches:
            block_fn = block_fn or fn_factory()
            block_slices = iter_block_slices(batch.field(0), block_bytes)
            yield pa.concat_arrays(
                [
                    block_fn(*batch[block_slice].flatten())
                    for block_slice in block_slices
                ]
            )

    return F.arrow_udf(compute, result_type)(
        F.struct(F.make_valid_utf8(null_to_empty("text")), *columns)
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its shuffle files immediately, unless configured otherwise.

    Shuffle files can be as large as the corpus and would otherwise remain until the next garbage collection.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def compute_shard_count(
    spark: SparkSession, n_entries: int, entries_per_shard: int
) -> int:
    """Return a shard count that keeps shards within ``entries_per_shard`` and is a multiple of the partition count."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(
        1, math.ceil(n_entries / entries_per_shard / n_partitions)
    )


def group_by_shard(df: DataFrame) -> GroupedData:
    """Group by the ``shard`` id, assigning shards to partitions round-robin."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "shard").groupBy(
        "shard"
    )
