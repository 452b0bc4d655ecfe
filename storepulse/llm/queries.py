"""Corpus jobs with their production settings. Each takes a Spark session and the directory of the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_false
from storepulse.llm import (
    exact_dedup,
    fertility,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality_model,
    token_counts,
    toxicity,
)
from storepulse.sources.tables import table_path

FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(source, "documents"))


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with the canonical id among documents with identical text."""
    return exact_dedup.exact_duplicates(read_documents(spark, source)).drop(
        "document_key"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Check each document against the length, repetition and tokeniser fertility rules."""
    return fertility.apply_quality_rules(
        read_documents(spark, source), FERTILITY_VOCABULARIES
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document quality with a model fitted on the training split, using log-binned ``n_chars`` as metadata."""
    docs = read_documents(spark, source)
    size_bucket = F.floor(F.log2("n_chars"))
    model = quality_model.fit_quality(
        docs, _read_training_labels(spark, source, "quality"), [size_bucket]
    )
    return _with_predictions(
        quality_model.score_quality(docs, model), QUALITY_THRESHOLD
    )


def documents_without_duplicate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    return line_dedup.remove_duplicate_lines(read_documents(spark, source))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with the smallest id in its near-duplicate group."""
    return near_dedup.near_duplicates(read_documents(spark, source)).drop("keep_key")


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = token_counts.count_tokens(
        read_documents(spark, source), COUNTING_VOCABULARY
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return pack_with_checksums(read_documents(spark, source)).drop("ids")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to the data mix."""
    return mixing.build_mix_report(read_documents(spark, source), MIX_CONFIG)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document toxicity with a model fitted on the training split."""
    scores = toxicity.score_toxicity(
        read_documents(spark, source), toxicity_model(spark, source)
    )
    return _with_predictions(scores, toxicity.TOXICITY_THRESHOLD)


def toxicity_model(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the training split of the labelled documents in ``source``."""
    return toxicity.fit_toxicity(
        read_documents(spark, source), _read_training_labels(spark, source, "toxic")
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the production vocabulary, returning each piece with its ``ids`` and their CRC32 checksum."""
    pieces = packing.pack_documents(
        docs, PACKING_VOCABULARY, EOS_TOKEN_ID, by_word=True
    )
    position_columns = ["doc_tokens", "sequence_id", "offset", "row_id"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *position_columns,
        "ids",
    )


def _is_held_out() -> Column:
    return null_to_false(F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0)


def _read_training_labels(
    spark: SparkSession, source: str, label_column: str
) -> DataFrame:
    labels = spark.read.parquet(table_path(source, "labels"))
    return labels.where(~_is_held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
