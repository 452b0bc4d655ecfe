"""Sample labelled training data for the classifiers and shard it for parallel fitting."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_empty, null_to_zero
from storepulse.llm.corpus import stored
from storepulse.operators.ordered import top_k_overall, top_k_per_group

MAX_TRAINING_ROWS = 32_768
# Each task holds a whole shard and its features in memory, so shards are limited by both row count and text size.
ROWS_PER_SHARD = 4_096
BYTES_PER_SHARD = 16 << 20

_RANDOM_KEY_RANGE = 1 << 53


class TrainingSet(NamedTuple):
    """Materialized ``rows`` with ``text``, ``label``, ``shard`` and a pseudorandom sort key, ``draw``."""

    rows: DataFrame
    shards: int


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, *extra_columns: Column
) -> TrainingSet:
    """Sample up to ``max_rows`` labelled documents by id hash, including any ``extra_columns``.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id, an id missing from ``docs``, or a label other than 0
    or 1 are skipped. Conflicting labels resolve to 1, and an id with several texts keeps the one that sorts first.
    Documents are assigned to shards round-robin, so no shard is empty. Long texts increase the shard count.
    """
    valid_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    random_key = F.pmod(F.xxhash64("doc_id"), F.lit(_RANDOM_KEY_RANGE))
    matched_labels = stored(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
            "draw", random_key
        )
    )
    # Downsample first so that each task does not send ``max_rows`` rows to the limit. This bounds the broadcast size.
    downsampled = matched_labels.where(
        F.col("draw") / _RANDOM_KEY_RANGE
        < (2 * max_rows + 100) / max(matched_labels.count(), 1)
    )
    sample = top_k_overall(downsampled, ["draw", "doc_id"], max_rows).withColumnRenamed(
        "rank", "turn"
    )
    texts = docs.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text"), *extra_columns
    )
    examples = stored(
        top_k_per_group(
            texts.join(F.broadcast(sample), "doc_id"), ["doc_id"], texts.columns[1:], 1
        )
    )

    n_rows, n_bytes = examples.agg(
        F.count("*"), null_to_zero(F.sum(F.octet_length("text")))
    ).first()
    n_shards = max(
        1,
        math.ceil(n_rows / ROWS_PER_SHARD),
        min(n_rows, math.ceil(n_bytes / BYTES_PER_SHARD)),
    )
    return TrainingSet(examples.withColumn("shard", F.col("turn") % n_shards), n_shards)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
