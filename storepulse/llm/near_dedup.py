"""Near-duplicate document detection using MinHash over word shingles."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.blocks import RaggedArray, shingles, split_words
from storepulse.llm.corpus import document_key, lookup_documents
from storepulse.llm.minhash import LshConfig
from storepulse.llm.similarity import assign_similarity_classes
from storepulse.operators.joins import lookup


def word_shingles(texts: pa.Array, width: int = 5) -> RaggedArray:
    """Return hashed shingles of ``width`` ASCII-lowercased words. A text with fewer words yields one shingle."""
    words = split_words(texts)
    return shingles(words.hashes(pc.ascii_lower(words.distinct)), width)


# The false-negative rate for a pair exactly at the similarity threshold is about 2e-6.
DOCUMENT_LSH_CONFIG = LshConfig(word_shingles, percent=75, bands=48, rows=5)


def near_duplicates(
    docs: DataFrame, config: LshConfig = DOCUMENT_LSH_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``group_size`` and ``keep_key`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are null.
    ``kept`` is true when that is the row's own id. A text without words never matches. ``keep_key`` is the document
    key of the group's canonical document, and also breaks ties between equal ids.
    """
    members = assign_similarity_classes(docs.select("doc_id", "text"), config)
    sort_key = F.struct(
        F.isnull("doc_id").alias("is_unnamed"), "doc_id", document_key(F.col("digest"))
    )
    clustered = members.where(F.col("class_key").isNotNull())
    groups = clustered.groupBy("class_key").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    canonical = F.coalesce("first", sort_key)
    return lookup(members, groups.where("group_size > 1"), ["class_key"]).select(
        "doc_id",
        "n_shingles",
        canonical["doc_id"].alias("component_id"),
        canonical["doc_id"].eqNullSafe(F.col("doc_id")).alias("kept"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        canonical["document_key"].alias("keep_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: LshConfig = DOCUMENT_LSH_CONFIG
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id."""
    canonical_keys = (
        near_duplicates(docs, config)
        .where("kept")
        .select(F.col("keep_key").alias("document_key"))
    )
    return lookup_documents(docs, canonical_keys.distinct()).select("document.*")
