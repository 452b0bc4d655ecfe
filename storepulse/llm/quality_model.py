"""A factorisation machine for document quality classification, based on Rendle, "Factorization Machines" (2010).

The features are hashed words, structural text statistics and hashed metadata. Each feature has a linear weight and
a latent vector, and each pairwise interaction is the dot product of two vectors. The interactions add up to half the
difference between the square of the sum and the sum of the squares, so scoring is linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.blocks import (
    RaggedArray,
    EncodedWords,
    iter_block_slices,
    split_words,
    is_run_start,
    hash_windows,
)
from storepulse.llm.corpus import map_text_blocks, group_by_shard
from storepulse.llm.training import MAX_TRAINING_ROWS, sigmoid, sample_training_examples
from storepulse.operators.kernels import to_list_array, to_matrix

# Each statistic in [0, 1] is encoded as this many ramp features, so the model can fit a piecewise-linear response.
_NUM_RAMPS = 8
_NUM_TEXT_STATS = 11
# Row layout of the parameter matrix: bias and ramp features, then hashed metadata, then hashed words.
_DENSE_SLOTS = 1 + _NUM_TEXT_STATS * _NUM_RAMPS
_METADATA_SLOTS = 1 << 10
_WORD_SLOTS = 1 << 15


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. In each of ``merges`` rounds, shards run ``epochs`` of AdaGrad and their results are averaged."""

    factors: int = 8
    merges: int = 2
    epochs: int = 3
    weight_rate: float = 0.2
    factor_rate: float = 0.005
    l2: float = 1e-4


class QualityModel(NamedTuple):
    """A fitted model: one ``parameters`` row per feature (weight, then latent vector) and its ``metadata`` columns."""

    parameters: np.ndarray
    metadata: Sequence[Column | str]

    def score(self) -> Column:
        """Return the probability that a document is high quality. Null or empty texts use only non-word features."""
        parameters = self.parameters

        def score_block(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            margins = [
                compute_margin(parameters[slots], values)[0]
                for slots, values in _extract_features(texts, metadata)
            ]
            return pa.array(sigmoid(np.array(margins)))

        return map_text_blocks(
            lambda: score_block, "double", _metadata_slots(self.metadata)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_rows: int = MAX_TRAINING_ROWS,
    settings: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on at most ``max_rows`` documents from ``sample_training_examples``; a ``label`` of 1 means high quality.

    Each ``metadata`` column is treated as categorical, with null as its own category. If there are no labelled
    documents, all scores stay close to 0.5.
    """
    examples = sample_training_examples(
        docs, labels, max_rows, _metadata_slots(metadata)
    )
    shape = (_DENSE_SLOTS + _METADATA_SLOTS + _WORD_SLOTS, 1 + settings.factors)
    parameters = np.random.default_rng(0).normal(0, 0.01, shape)
    mean_parameters = F.array(
        *[F.avg(F.col("parameters")[i]) for i in range(shape[1])]
    ).alias("parameters")
    for _ in range(settings.merges):
        shard_parameters = group_by_shard(examples.rows).applyInArrow(
            lambda shard: _fit_shard(shard, parameters, settings),
            "slot long, parameters array<float>",
        )
        averaged = (
            shard_parameters.groupBy("slot")
            .agg(mean_parameters)
            .toArrow()
            .sort_by("slot")
        )
        parameters = to_matrix(averaged["parameters"]) if len(averaged) else parameters
    return QualityModel(parameters, metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row, based on its text and the model's metadata columns."""
    return docs.select("doc_id", model.score().alias("score"))


def compute_margin(
    parameters: np.ndarray, values: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return a document's log odds and weighted latent vector sum, given its features' parameter rows and values."""
    terms = parameters * values[:, None]
    sums = values @ parameters
    return (
        sums[0] + 0.5 * (sums[1:] @ sums[1:] - np.square(terms[:, 1:]).sum()),
        sums[1:],
    )


def _fit_shard(
    shard: pa.Table, initial_parameters: np.ndarray, settings: TrainingConfig
) -> pa.Table:
    (shard,) = shard.sort_by("draw").combine_chunks().to_batches()
    blocks = (shard[block_slice] for block_slice in iter_block_slices(shard["text"]))
    examples = [
        example
        for block in blocks
        for example in _extract_features(block["text"], block["metadata"])
    ]
    parameters = initial_parameters.copy()
    squared_grad_sums = np.full(initial_parameters.shape, 1e-2)
    learning_rates = np.array(
        [settings.weight_rate, *[settings.factor_rate] * settings.factors]
    )
    for _ in range(settings.epochs):
        for (slots, values), label in zip(examples, shard["label"].to_numpy()):
            active_params = parameters[slots]
            log_odds, vector_sum = compute_margin(active_params, values)
            partials = np.column_stack(
                [
                    np.ones(len(slots)),
                    vector_sum - active_params[:, 1:] * values[:, None],
                ]
            )
            gradient = (sigmoid(log_odds) - label) * values[
                :, None
            ] * partials + settings.l2 * active_params
            squared_grad_sums[slots] = accumulator = (
                squared_grad_sums[slots] + gradient**2
            )
            parameters[slots] = active_params - learning_rates * gradient / np.sqrt(
                accumulator
            )
    return pa.table(
        {
            "slot": np.arange(len(parameters)),
            "parameters": to_list_array(parameters.astype(np.float32)),
        }
    )


def _metadata_slots(metadata: Sequence[Column | str]) -> Column:
    """Hash each metadata column to one feature slot, using a disjoint slot range per column."""
    width = _METADATA_SLOTS // max(len(metadata), 1)
    slots = [
        i * width + F.pmod(F.xxhash64(column), F.lit(width))
        for i, column in enumerate(metadata)
    ]
    return F.array(*slots).cast("array<long>").alias("metadata")


def _extract_features(
    texts: pa.Array, metadata: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each document's distinct feature slots and their values. Word features are L2-normalised."""
    words = split_words(texts)
    hashes = words.hashes()
    slots, counts = RaggedArray(
        hashes.values % np.uint64(_WORD_SLOTS), hashes.lengths
    ).tally()
    term_freqs = RaggedArray(
        counts / np.repeat(hashes.lengths, slots.lengths), slots.lengths
    )
    ramps = (
        _compute_text_stats(texts, words, hashes, term_freqs)[:, :, None] * _NUM_RAMPS
        - np.arange(_NUM_RAMPS)
    ).clip(0, 1)
    dense_slots = np.arange(_DENSE_SLOTS)
    for ramp, meta_slots, word_slots, freqs in zip(
        ramps, RaggedArray.of(metadata).lists(), slots.lists(), term_freqs.lists()
    ):
        yield (
            np.concatenate(
                [
                    dense_slots,
                    _DENSE_SLOTS + meta_slots,
                    _DENSE_SLOTS + _METADATA_SLOTS + word_slots,
                ]
            ),
            np.concatenate(
                [[1], ramp.ravel(), np.ones(len(meta_slots)), np.sqrt(freqs)]
            ),
        )


def _compute_text_stats(
    texts: pa.Array, words: EncodedWords, hashes: RaggedArray, term_freqs: RaggedArray
) -> np.ndarray:
    """Compute the structural statistics of each text, scaled to roughly [0, 1]."""
    n_words = np.maximum(hashes.lengths, 1)
    trigrams = hash_windows(hashes, range(3))

    def fraction_matching(pattern: str) -> np.ndarray:
        return words.sums(pc.match_substring_regex(words.distinct, pattern)) / n_words

    statistics = {
        "length": np.log10(n_words) / 4,
        "line length": np.log10(
            n_words / (pc.count_substring(texts, "\n").to_numpy() + 1)
        )
        / 3,
        "word length": words.sums(pc.utf8_length(words.distinct)) / n_words / 16,
        "words in capitals": words.sums(pc.utf8_is_upper(words.distinct)) / n_words,
        "words without letters": 1 - fraction_matching(r"\pL"),
        "words with digits": fraction_matching(r"[0-9]"),
        "words with symbols": fraction_matching(r"[^\pL\pM\pN.,'-]"),
        "words that end a clause": fraction_matching(r"[.,]$"),
        "words said twice running": hashes.sums(
            ~is_run_start(hashes.values) & ~is_run_start(hashes.rows())
        )
        / n_words,
        "repeated triples": (trigrams.lengths - trigrams.as_sets().lengths) / n_words,
        "concentration of words": np.sqrt(term_freqs.sums(term_freqs.values**2)),
    }
    return np.column_stack(list(statistics.values()))
