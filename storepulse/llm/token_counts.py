"""Byte-level BPE token counting. Merges are applied with a heap and a linked list, without producing token ids."""

from __future__ import annotations

import json
import re
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from storepulse.functions.nulls import null_to_zero
from storepulse.llm.blocks import RaggedArray, WordCache, EncodedWords
from storepulse.llm.corpus import BlockFunction, map_text_blocks
from storepulse.llm.vocabularies import read_vocabulary

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row; both counts are 0 for a null or empty text.

    ``vocabulary`` is a byte-level BPE file from the ``tokenizers`` library, and the counts match that library's: a
    special token in the text counts as one token, and none are added. Each distinct word is tokenised once per task,
    and no shuffle is needed.
    """
    vocabulary_bytes = read_vocabulary(vocabulary)
    _check_supported(json.loads(vocabulary_bytes))
    return docs.select(
        "doc_id",
        null_to_zero(F.octet_length("text")).cast("long").alias("n_bytes"),
        map_text_blocks(partial(_make_token_counter, vocabulary_bytes), "long").alias(
            "n_tokens"
        ),
    )


def bpe_token_count(piece: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the tokens in ``piece`` after BPE merging. The lowest-ranked pair merges first, leftmost on ties."""
    n_symbols, get_rank = len(piece), ranks.get
    heap = [
        (rank, index)
        for index, rank in enumerate(map(get_rank, pairwise(piece)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing empty symbol is a sentinel: it follows the last symbol and, as index -1, precedes the first.
    symbols = [*piece, ""]
    next_index = [*range(1, n_symbols + 2)]
    prev_index = [*range(-1, n_symbols)]
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        n_merges += 1
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_symbols - n_merges


def _make_token_counter(vocabulary: bytes) -> BlockFunction:
    spec = json.loads(vocabulary)
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    special_tokens = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    is_safe_start = np.ones(256, bool)
    is_safe_start[
        [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
    ] = False

    def count_chunk(chunk: str) -> int:
        parts = split_on_special_tokens(chunk)
        return (
            len(parts)
            - 1
            + sum(
                [
                    bpe_token_count(piece, ranks)
                    for part in parts
                    for piece, _ in pre_tokenize(part)
                ]
            )
        )

    count_cache = WordCache(
        lambda chunks: pa.array(map(count_chunk, chunks), pa.int64(), size=len(chunks))
    )

    def count_block(texts: pa.Array) -> pa.Array:
        chunks = _split_chunks(texts, is_safe_start)
        return pa.array(chunks.sums(count_cache(chunks.distinct)))

    return count_block


def _split_chunks(texts: pa.Array, is_safe_start: np.ndarray) -> EncodedWords:
    """Split texts before each space or newline followed by an ``is_safe_start`` byte; no token spans such a boundary."""
    data = b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False))
    text_bytes = RaggedArray(
        np.frombuffer(data, np.uint8), pc.binary_length(texts).to_numpy()
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    leading = text_bytes.values[:-1]
    is_boundary[: len(leading)] = (
        (leading == ord(" ")) | (leading == ord("\n"))
    ) & is_safe_start[text_bytes.values[1:]]
    # Ignore the lookahead at a text's last byte, because the following byte belongs to the next text.
    is_boundary[text_bytes.offsets() - 1] = False
    is_boundary[text_bytes.offsets()] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pc.dictionary_encode(
        pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
    )
    return EncodedWords(
        chunks.dictionary,
        RaggedArray(
            chunks.indices.to_numpy(),
            np.diff(np.searchsorted(boundaries, text_bytes.offsets())),
        ),
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError("only plain byte-level BPE vocabularies can be counted")
