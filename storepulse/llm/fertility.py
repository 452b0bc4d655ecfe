"""Quality rules based on tokeniser fertility: how well public vocabularies compress a text.

Prose yields relatively few, varied tokens. Noise, encoded data and mojibake need about one token per character or
trigger byte fallback, and filler text repeats the same few tokens. Normal ranges differ by script and language, so
each can have its own bounds. The bounds are fixed, so a document's result never depends on other documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from storepulse.functions.nulls import null_to_empty
from storepulse.llm.blocks import (
    RaggedArray,
    WordCache,
    EncodedWords,
    to_struct_array,
    to_code_points,
    factorize_hashes,
    split_words,
    hash_windows,
)
from storepulse.llm.corpus import WORD_PATTERN, BlockFunction, map_text_blocks
from storepulse.llm.vocabularies import (
    to_token_id_array,
    load_tiktoken_encoding,
    read_vocabulary,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class QualityBounds(NamedTuple):
    """Accepted ranges for a text's token metrics."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    # In bits, for long texts. Short texts cannot reach this entropy, so their threshold is lowered.
    min_entropy: float = 4.5


# The main Unicode ranges for the letters of each script.
SCRIPT_RANGES = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)],
    "other": [(0x530, 0x58F), (0x780, 0x7FF), (0x980, 0xDFF), (0xE80, 0x1CFF)],
}

# Scripts in "other" are tokenised almost entirely by byte fallback, so only entropy is informative for them.
SCRIPT_BOUNDS = {
    "latin": QualityBounds(1.2, 7.0, 0.35, 5.5),
    "greek": QualityBounds(0.6, 4.0, 0.45),
    "cyrillic": QualityBounds(1.0, 6.0, 0.25),
    "hebrew": QualityBounds(0.6, 4.0, 0.45),
    "arabic": QualityBounds(0.6, 4.0, 0.45),
    "devanagari": QualityBounds(0.5, 4.0, 0.7),
    "thai": QualityBounds(0.5, 4.0, 0.5),
    "cjk": QualityBounds(0.45, 4.0, 0.7),
    "other": QualityBounds(0.2, 7.0, 1.0, 3.0),
}
# Calibrated on labelled samples so that over 99.5% of each language's good documents pass.
LANGUAGE_BOUNDS = {
    ("en", "latin"): QualityBounds(1.55, 7.0, 0.08, 6.25),
    ("de", "latin"): QualityBounds(1.55, 6.0, 0.1, 6.25),
    ("es", "latin"): QualityBounds(1.45, 6.0, 0.1, 6.2),
    ("fr", "latin"): QualityBounds(1.45, 6.0, 0.1, 6.2),
}

# Even in very short prose, only about this fraction of tokens is distinct.
_DISTINCT_RATIO = 0.77
_REPEAT_NGRAM_SIZE = 5
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_repeat_words long, script string,"
    " chars_per_token double, fallback_share double, token_entropy double"
)


def apply_quality_rules(
    docs: DataFrame,
    vocabularies: Sequence[str],
    language_bounds: Mapping[tuple[str, str], QualityBounds] = LANGUAGE_BOUNDS,
    script_bounds: Mapping[str, QualityBounds] = SCRIPT_BOUNDS,
) -> DataFrame:
    """Return each row's ``doc_id``, word and repetition counts, ``kept`` flag, rejection ``reason`` and token metrics.

    ``vocabularies`` are paths to SentencePiece ``.model`` or ``.tiktoken`` files. Words are tokenised individually,
    and metrics are averaged across vocabularies. A text is ``base_failed`` if it is too short or repetitive; this
    includes null and empty texts, whose metrics are all 0. Otherwise it is ``kept`` if it is within the inclusive
    bounds for its ``lang`` and dominant script. The script's bounds apply if ``lang`` is null, has no bounds, or is
    missing from the schema. No shuffle is required.
    """
    files = [(path, read_vocabulary(path)) for path in vocabularies]
    lines = F.filter(
        F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics_df = docs.select(
        "doc_id",
        (F.col("lang") if "lang" in docs.columns else F.lit(None)).alias("lang"),
        (F.size(lines) - F.size(F.array_distinct(lines)))
        .cast("long")
        .alias("n_dup_lines"),
        map_text_blocks(partial(_make_metrics_fn, files), _METRICS_SCHEMA).alias(
            "measures"
        ),
    ).select("*", "measures.*")

    is_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    bounds = F.col("band")
    n_tokens = F.try_divide("word_chars", "chars_per_token")
    # The effective vocabulary size grows with text length at first, then saturates at 2 ** min_entropy.
    entropy_threshold = -F.log2(
        1 / (_DISTINCT_RATIO * n_tokens) + F.pow(2, -bounds.min_entropy)
    )
    reason = (
        F.when(is_short, "too few words")
        .when(is_repetitive, "repeated words")
        .when(F.col("fallback_share") > bounds.max_fallback_share, "byte fallback")
        .when(F.col("chars_per_token") < bounds.min_chars_per_token, "short tokens")
        .when(F.col("chars_per_token") > bounds.max_chars_per_token, "long tokens")
        .when(F.col("token_entropy") < entropy_threshold, "low entropy")
    )
    return metrics_df.withColumn(
        "band", _lookup_bounds(language_bounds, script_bounds)
    ).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        (is_short | is_repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        *["script", "chars_per_token", "fallback_share", "token_entropy"],
    )


def _lookup_bounds(
    language_bounds: Mapping[tuple[str, str], QualityBounds],
    script_bounds: Mapping[str, QualityBounds],
) -> Column:
    def to_struct(bounds: QualityBounds) -> Column:
        return F.struct(
            *[
                F.lit(float(value)).alias(name)
                for name, value in bounds._asdict().items()
            ]
        )

    lang, script = F.col("lang"), F.col("script")
    return F.coalesce(
        *[
            F.when((lang == key[0]) & (script == key[1]), to_struct(bounds))
            for key, bounds in language_bounds.items()
        ],
        *[
            F.when(script == name, to_struct(bounds))
            for name, bounds in {**SCRIPT_BOUNDS, **script_bounds}.items()
        ],
    )


def _make_metrics_fn(files: Sequence[tuple[str, bytes]]) -> BlockFunction:
    tokenizers = [
        (WordCache(encode), is_fallback)
        for encode, is_fallback in (_load_word_tokenizer(*file) for file in files)
    ]
    # Indexed by code point + 1 to match to_code_points. Script id 0 means "not a letter".
    script_lookup = np.zeros(0x110001, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script_lookup[first + 1 : last + 2] = script_id

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        chars = to_code_points(texts)
        n_scripts = len(SCRIPT_RANGES) + 1
        word_chars = words.sums(pc.utf8_length(words.distinct))
        script_counts = np.bincount(
            chars.rows() * n_scripts + script_lookup[chars.values],
            minlength=len(texts) * n_scripts,
        )
        metrics = [
            _compute_fertility_metrics(
                words.expand(encode(words.distinct)), is_fallback, word_chars
            )
            for encode, is_fallback in tokenizers
        ]
        chars_per_token, fallback_share, token_entropy = np.mean(metrics, axis=0)
        return to_struct_array(
            n_words=words.codes.lengths,
            word_chars=word_chars,
            n_symbols=words.sums(
                pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN)
            ),
            n_repeat_words=_count_repeated_words(words),
            script=pa.array(SCRIPT_RANGES.keys(), pa.string()).take(
                script_counts.reshape(-1, n_scripts)[:, 1:].argmax(axis=1)
            ),
            chars_per_token=chars_per_token,
            fallback_share=fallback_share,
            token_entropy=token_entropy,
        )

    return compute_metrics


def _load_word_tokenizer(
    path: str, contents: bytes
) -> tuple[Callable[[list[str]], pa.Array], np.ndarray]:
    """Return a function that encodes words as token ids, and a mask of the ids that are byte-fallback tokens."""
    if path.endswith(".tiktoken"):
        encoding = load_tiktoken_encoding(contents)
        is_fragment = [
            "\ufffd" in encoding.decode([token]) for token in range(encoding.n_vocab)
        ]
        return lambda words: to_token_id_array(
            encoding.encode_ordinary(" " + word) for word in words
        ), np.array(is_fragment)
    processor = SentencePieceProcessor(model_proto=contents)
    is_byte = processor.is_byte(list(range(processor.vocab_size())))
    return lambda words: to_token_id_array(
        processor.encode(words, num_threads=1)
    ), np.array(is_byte)


def _compute_fertility_metrics(
    tokens: RaggedArray, is_fallback: np.ndarray, n_chars: np.ndarray
) -> list[np.ndarray]:
    """Return each text's characters per token, share of fallback tokens, and token entropy in bits."""
    n_tokens = np.maximum(tokens.lengths, 1)
    distinct_tokens, counts = tokens.tally()
    probs = counts / np.repeat(n_tokens, distinct_tokens.lengths)
    entropy = distinct_tokens.sums(probs * np.log2(1 / probs))
    return [
        n_chars / n_tokens,
        distinct_tokens.sums(probs * is_fallback[distinct_tokens.values]),
        entropy,
    ]


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    codes = words.codes
    ngrams = factorize_hashes(
        hash_windows(
            RaggedArray(codes.values.astype(np.uint64), codes.lengths),
            range(_REPEAT_NGRAM_SIZE),
        )
    )
    repeated = np.flatnonzero(np.bincount(ngrams.values)[ngrams.values] > 1)
    ngram_starts = (
        repeated + (codes.offsets() - ngrams.offsets())[ngrams.rows()[repeated]]
    )
    covered = np.zeros(len(codes.values), bool)
    covered[ngram_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return codes.sums(covered)
