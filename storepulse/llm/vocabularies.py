"""Load and apply public tokenizer files. Files are read on the driver and serialized with the tasks."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from storepulse.llm.blocks import RaggedArray

_ENCODE_BATCH_SIZE = 64
# Pre-tokenization regex for byte-level BPE, which rank files do not include.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. Relative paths resolve against the ``TOKENIZER_DIR`` environment variable, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def load_tokenizer(vocabulary: bytes) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def load_tiktoken_encoding(vocabulary: bytes) -> Encoding:
    """Build a tiktoken encoding from a file of Base64-encoded byte-level tokens and their ranks."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    return Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_word_encoder(vocabulary: bytes) -> Callable[[list[str]], pa.Array]:
    """Return a function that encodes each word independently into token ids.

    Per-call overhead costs as much as encoding a short word, so words are batched with a special separator token.
    """
    tokenizer = load_tokenizer(vocabulary)
    tokenizer.add_special_tokens(["\n"])
    separator_id = tokenizer.token_to_id("\n")

    def encode(words: list[str]) -> pa.Array:
        batches = (
            "\n".join(words[start : start + _ENCODE_BATCH_SIZE]) + "\n"
            for start in range(0, len(words), _ENCODE_BATCH_SIZE)
        )
        ids = encode_texts(tokenizer, batches).flatten().to_numpy()
        return RaggedArray(
            ids[ids != separator_id],
            np.diff(np.flatnonzero(ids == separator_id), prepend=-1) - 1,
        ).to_arrow()

    return encode


def encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.Array:
    """Return the token ids of each text."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return to_token_id_array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )


def to_token_id_array(sequences: Iterable[Sequence[int]]) -> pa.Array:
    """Convert sequences of token ids to an Arrow list array."""
    ids, lengths = [], []
    for sequence in sequences:
        ids += sequence
        lengths.append(len(sequence))
    return RaggedArray(np.array(ids, np.int32), np.array(lengths, np.int64)).to_arrow()
