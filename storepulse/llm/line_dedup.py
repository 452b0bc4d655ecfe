"""Fuzzy line deduplication: keep only the first line in each cluster of near-duplicate lines across a corpus."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_empty
from storepulse.llm.blocks import RaggedArray, to_code_points, shingles
from storepulse.llm.corpus import document_key, stored
from storepulse.llm.minhash import LshConfig
from storepulse.llm.similarity import assign_similarity_classes
from storepulse.operators.joins import lookup


def character_shingles(lines: pa.Array, width: int = 5) -> RaggedArray:
    """Hash all n-grams of ``width`` code points. A shorter line yields one shingle, and a blank line yields none."""
    return shingles(
        to_code_points(pc.if_else(pc.ascii_is_space(lines), "", lines)), width
    )


# LSH recall is over 99% for pairs exactly at the threshold, and over 99.9% at a similarity of 0.85.
LINE_LSH_CONFIG = LshConfig(
    character_shingles, percent=80, bands=16, rows=6, block_bytes=1 << 18
)


def find_duplicate_lines(
    docs: DataFrame, config: LshConfig = LINE_LSH_CONFIG
) -> DataFrame:
    """Return the lines to remove: ``doc_id``, ``document_key``, zero-based ``line``, ``keep_id`` and ``keep_line``.

    Texts are split on line feeds, and lines are compared without normalisation; blank lines are always kept.
    Near-duplicate lines form connected components, within or across documents. The first line of each component is
    kept, ordered by id (nulls last) and then by position.
    """
    keyed = docs.select("doc_id", document_key(), F.split("text", "\n").alias("lines"))
    line_structs = F.transform(
        "lines",
        lambda text, index: F.struct(
            "doc_id", "document_key", index.alias("line"), text.alias("text")
        ),
    )
    clustered = assign_similarity_classes(
        keyed.select(F.inline(line_structs)), config
    ).drop("digest", "n_shingles")
    members = stored(clustered.where(F.col("class_key").isNotNull()))
    sort_key = F.struct(
        F.isnull("doc_id").alias("is_unnamed"), "doc_id", "document_key", "line"
    )
    clusters = members.groupBy("class_key").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("count")
    )
    duplicates = lookup(
        members, clusters.where("count > 1"), ["class_key"], "inner"
    ).where(sort_key != F.col("first"))
    keep_columns = [
        F.col("first.doc_id").alias("keep_id"),
        F.col("first.line").alias("keep_line"),
    ]
    return duplicates.select("doc_id", "document_key", "line", *keep_columns)


def remove_duplicate_lines(
    docs: DataFrame, config: LshConfig = LINE_LSH_CONFIG
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original line count ``n_lines`` and ``removed_lines``.

    The output text is empty if the input is null or all of its lines are removed. Duplicate rows are treated as the
    same document and get the same result.
    """
    removed_lines = F.sort_array(F.collect_set("line")).alias("removed_lines")
    removals = stored(
        find_duplicate_lines(docs, config).groupBy("document_key").agg(removed_lines)
    )
    joined = docs.select("doc_id", "text", document_key()).join(
        removals, "document_key", "left"
    )
    lines_df = joined.select(
        "doc_id",
        F.split(null_to_empty("text"), "\n").alias("lines"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(kept_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return lines_df.select(
        "doc_id",
        text.alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        "removed_lines",
    )
