"""Toxicity classifier using FTRL-Proximal logistic regression (McMahan et al., "Ad Click Prediction", 2013).

Features are binary: the 64-bit hashes of a text's unigrams, bigrams and skip-grams. Shards of the labelled sample
are fitted in parallel and their weights averaged. L1 regularization keeps the model sparse, so it is serialized
with the tasks and scoring requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.blocks import (
    RaggedArray,
    iter_block_slices,
    split_words,
    is_run_start,
    hash_windows,
)
from storepulse.llm.corpus import BlockFunction, map_text_blocks, group_by_shard
from storepulse.llm.training import MAX_TRAINING_ROWS, sigmoid, sample_training_examples

TOXICITY_THRESHOLD = 0.5
MAX_WEIGHTS = 1 << 18

# Word offsets for each n-gram type: unigrams, bigrams and one-word skip-grams.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Constant feature present in every text. Its weight is the bias.
_BIAS_FEATURE = 0
_BIAS_FEATURE_VALUE = 3.0
# Number of low hash bits used to prefilter features before lookup.
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. ``alpha`` and ``beta`` control the per-coordinate learning rates; ``l1`` is per epoch.

    A feature's value is its absolute log odds ratio between the classes, with a pseudocount of ``smoothing``. Each
    update masks a ``dropout`` fraction of the features, so a toxic term gains weight even if it never occurs alone.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.8
    l2: float = 0.1
    epochs: int = 10
    smoothing: float = 8.0
    dropout: float = 0.35


class ToxicityModel(NamedTuple):
    """A sparse linear model: ``features`` in ascending order, their ``weights``, and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Null or empty text is scored using only the bias."""
        return map_text_blocks(partial(_make_scorer, *self), "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_weights: int = MAX_WEIGHTS,
    settings: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on up to ``max_rows`` documents from ``sample_training_examples``. A ``label`` of 1 means toxic.

    Keeps the ``max_weights`` largest weights by magnitude. With no labelled documents, the model flags nothing as toxic.
    """
    training_set = sample_training_examples(docs, labels, max_rows)
    shard_weights = group_by_shard(training_set.rows).applyInArrow(
        lambda shard: _fit_shard(shard, settings), "feature long, weight float"
    )
    avg_weights = shard_weights.groupBy("feature").agg(
        (F.sum("weight") / training_set.shards).alias("weight")
    )
    top_weights = avg_weights.orderBy(
        F.col("feature") != _BIAS_FEATURE, F.abs("weight").desc(), "feature"
    ).limit(max_weights + 1)
    features, weights = (
        column.to_numpy() for column in top_weights.toArrow().sort_by("feature").columns
    )
    is_bias = features == _BIAS_FEATURE
    return ToxicityModel(
        features[~is_bias],
        weights[~is_bias],
        float(weights[is_bias].sum()) if len(weights) else -1.0,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1 that depends only on its text."""
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(model.score() < threshold)


def fit_ftrl(
    examples: list[np.ndarray],
    labels: np.ndarray,
    feature_values: np.ndarray,
    settings: FtrlConfig,
) -> np.ndarray:
    """Fit one weight per feature. Each example is an array of feature indices; feature 0 (the bias) is implicit."""
    z = np.zeros(len(feature_values))
    n = np.zeros(len(feature_values))
    rng = np.random.default_rng(0)
    l1 = settings.l1 * settings.epochs

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-l1, l1) - z) / (
            (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for example, label in zip(examples, labels):
            active = np.append(example[rng.random(len(example)) >= settings.dropout], 0)
            x = feature_values[active]
            old_z = z[active]
            old_n = n[active]
            w = compute_weights(old_z, old_n)
            gradient = (sigmoid(w @ x) - label) * x
            n[active] = new_n = old_n + gradient**2
            z[active] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * w
            )
    return compute_weights(z, n)


def _make_scorer(
    features: np.ndarray, weights: np.ndarray, bias: float
) -> BlockFunction:
    lookup_features = _make_feature_lookup(features)

    def score(texts: pa.Array) -> pa.Array:
        feature_indices = [
            lookup_features(ngrams).tally()[0] for ngrams in _extract_features(texts)
        ]
        return pa.array(
            sigmoid(
                bias
                + sum(
                    indices.sums(weights[indices.values]) for indices in feature_indices
                )
            )
        )

    return score


def _fit_shard(shard: pa.Table, settings: FtrlConfig) -> pa.Table:
    """Fit one shard and return its nonzero weights. Only features in at least two of its documents are used."""
    shard = shard.sort_by("draw")
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_numpy()
    blocks = [
        [ngrams.as_sets() for ngrams in _extract_features(texts[block_slice])]
        for block_slice in iter_block_slices(texts)
    ]
    hashes = np.concatenate([ngrams.values for block in blocks for ngrams in block])
    hashes.sort()
    duplicates = hashes[~is_run_start(hashes)]
    features = duplicates[is_run_start(duplicates)]

    lookup_features = _make_feature_lookup(features)
    examples = [
        1 + np.concatenate(indices)
        for block in blocks
        for indices in zip(*[lookup_features(ngrams).lists() for ngrams in block])
    ]
    count_features = partial(
        np.bincount, np.concatenate(examples), minlength=1 + len(features)
    )
    is_toxic = np.repeat(labels, list(map(len, examples)))
    toxic_rate = (labels.sum() + 1) / (len(labels) + 2)
    toxic_counts = count_features(is_toxic) / toxic_rate
    clean_counts = count_features(1 - is_toxic) / (1 - toxic_rate)
    feature_values = np.abs(
        np.log(
            (toxic_counts + settings.smoothing) / (clean_counts + settings.smoothing)
        )
    )
    feature_values[0] = _BIAS_FEATURE_VALUE

    weights = (
        fit_ftrl(examples, labels, feature_values, settings) * feature_values
    ).astype(np.float32)
    return pa.table(
        {"feature": np.append(_BIAS_FEATURE, features), "weight": weights}
    ).filter(weights != 0)


def _extract_features(texts: pa.Array) -> list[RaggedArray]:
    """Return hashed features per n-gram type. Words are lowercased and stripped of surrounding punctuation."""
    words = split_words(texts)
    hashes = words.hashes(
        pc.utf8_lower(pc.utf8_trim(words.distinct, string.punctuation + "¡¿«»‘’“”„…"))
    )
    ngrams_by_type = [hash_windows(hashes, offsets) for offsets in _NGRAM_OFFSETS]
    return [
        RaggedArray(ngrams.values.view(np.int64), ngrams.lengths)
        for ngrams in ngrams_by_type
    ]


def _make_feature_lookup(known: np.ndarray) -> Callable[[RaggedArray], RaggedArray]:
    """Return a function that maps features to their indices in the sorted ``known`` array, dropping unknown ones."""
    mask = (1 << _PREFILTER_BITS) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[known & mask] = True

    def lookup_features(features: RaggedArray) -> RaggedArray:
        candidates = np.flatnonzero(prefilter[features.values & mask])
        indices = np.searchsorted(known, features.values[candidates]).clip(
            max=len(known) - 1
        )
        is_known = known[indices] == features.values[candidates]
        return RaggedArray(
            indices[is_known],
            np.diff(np.searchsorted(candidates[is_known], features.offsets())),
        )

    return lookup_features
