"""Vectorised operations on a size-bounded block of texts within a task: word splitting, hashing and shingling."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 21

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 64
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


class RaggedArray(NamedTuple):
    """One variable-length list of numbers per text, stored as flat values and list lengths."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> RaggedArray:
        return cls(
            pc.list_flatten(lists).to_numpy(),
            pc.list_value_length(lists).to_numpy().astype(np.int64),
        )

    def offsets(self) -> np.ndarray:
        """Return the start offset of each list, followed by the end offset of the last."""
        return np.concatenate([[0], np.cumsum(self.lengths)])

    def rows(self) -> np.ndarray:
        """Return the index of the list that contains each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def lists(self) -> list[np.ndarray]:
        """Return each list as a view of ``values``."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets().tolist())
        ]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per list, given one weight for each value."""
        totals = np.zeros(
            (len(self.lengths), *weights.shape[1:]), np.result_type(weights, np.int64)
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets()[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of each list by a boolean mask."""
        return RaggedArray(self.values[mask], self.sums(mask))

    def as_sets(self) -> RaggedArray:
        """Return the distinct values of each list in ascending order."""
        sorted_lists = RaggedArray(self.values.copy(), self.lengths)
        for values in sorted_lists.lists():
            values.sort()
        is_first = is_run_start(sorted_lists.values)
        is_first[self.offsets()[:-1][self.lengths > 0]] = True
        return sorted_lists.where(is_first)

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the sorted distinct values of each list and their counts. Values must fit in 32 bits."""
        packed = np.sort(self.rows() << 32 | self.values.astype(np.int64))
        run_starts = np.flatnonzero(is_run_start(packed))
        distinct = packed[run_starts]
        lengths = np.bincount(distinct >> 32, minlength=len(self.lengths))
        return RaggedArray(distinct & 0xFFFFFFFF, lengths), np.diff(
            run_starts, append=len(packed)
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets().astype(np.int32), self.values)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the distinct words, and each text as a list of indices into them."""

    distinct: pa.Array
    codes: RaggedArray

    def hashes(self, forms: pa.Array | None = None) -> RaggedArray:
        """Return each text's 64-bit word hashes. If given, ``forms`` are hashed in place of the distinct words."""
        word_bytes = (
            (self.distinct if forms is None else forms)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return RaggedArray(word_hashes[self.codes.values], self.codes.lengths)

    def sums(self, weights: pa.Array) -> np.ndarray:
        """Sum ``weights`` over the words of each text, given one weight for each distinct word."""
        return self.codes.sums(
            weights.to_numpy(zero_copy_only=False)[self.codes.values]
        )

    def expand(self, lists: pa.Array) -> RaggedArray:
        """Replace each word with its entry in ``lists``, such as its token ids, and flatten per text."""
        return RaggedArray(
            lists.take(self.codes.values).flatten().to_numpy(),
            self.sums(pc.list_value_length(lists)),
        )


class WordCache:
    """Caches the results of an expensive per-word function within a task, up to ``max_bytes`` and without eviction.

    Frequent words tend to appear early, so they are the ones cached. Uncached words are recomputed in each block.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        result_indices = np.full(len(distinct_words), -1)
        result_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_words.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(self._words) + np.arange(len(misses))
        results = pa.concat_arrays(
            [
                self._results,
                self._compute(misses.to_numpy(zero_copy_only=False).tolist()),
            ]
        )
        if self._words.nbytes + misses.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = (
                pa.concat_arrays([self._words, misses]),
                results,
            )
        return results.take(result_indices)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return slices that divide ``texts`` into blocks of about ``block_bytes``. A single text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        is_run_start((np.cumsum(sizes) - sizes) // block_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = pc.dictionary_encode(word_lists.flatten())
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return EncodedWords(
        encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), lengths)
    )


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Convert each text to its code points, offset by one to reserve 0 for padding."""
    code_points = np.frombuffer(
        "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )
    return RaggedArray(
        code_points + np.uint64(1), pc.utf8_length(texts).to_numpy().astype(np.int64)
    )


def hash_windows(
    symbols: RaggedArray, positions: tuple[int, ...] | range
) -> RaggedArray:
    """Return a 64-bit hash of the symbols at ``positions`` in each sliding window that fits within a text."""
    span = positions[-1]
    n_windows = max(len(symbols.values) - span, 0)
    hashes = combine(
        *[symbols.values[position : position + n_windows] for position in positions],
        seed=span,
    )
    in_bounds = np.ones(len(symbols.values), bool)
    offsets = symbols.offsets()
    for from_end in range(1, span + 1):
        in_bounds[offsets[1:][symbols.lengths >= from_end] - from_end] = False
    return RaggedArray(
        hashes[in_bounds[:n_windows]], np.maximum(symbols.lengths - span, 0)
    )


def shingles(symbols: RaggedArray, width: int) -> RaggedArray:
    """Hash all n-grams of ``width`` symbols. A shorter text is padded to one shingle, and an empty text has none."""
    pad_lengths = np.where(
        symbols.lengths > 0, np.maximum(width - symbols.lengths, 0), 0
    )
    padded = np.insert(symbols.values, np.repeat(symbols.offsets()[1:], pad_lengths), 0)
    return hash_windows(
        RaggedArray(padded, symbols.lengths + pad_lengths), range(width)
    )


def factorize_hashes(
    hashes: RaggedArray, group_ids: np.ndarray | None = None
) -> RaggedArray:
    """Map hashes to dense integer codes, shared by equal hashes in the same group. By default, each text is a group."""
    group_ids = np.arange(len(hashes.lengths)) if group_ids is None else group_ids
    salted = hashes.values + np.repeat(
        combine(group_ids.astype(np.uint64)), hashes.lengths
    )
    order = np.argsort(salted)
    codes = np.empty(len(salted), np.int32)
    codes[order] = np.cumsum(is_run_start(salted[order]), dtype=np.int32) - 1
    return RaggedArray(codes, hashes.lengths)


def combine(*parts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Combine uint64 arrays of the same shape into one element-wise hash. The result depends on argument order."""
    state = np.full(parts[0].shape, seed + 1, np.uint64)
    for part in parts:
        state *= _GOLDEN
        state += part
    state ^= state >> np.uint64(30)
    state *= _MIX_1
    state ^= state >> np.uint64(27)
    state *= _MIX_2
    state ^= state >> np.uint64(31)
    return state


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.Array:
    """Combine columns of equal length into a struct array."""
    return pa.record_batch(columns).to_struct_array()
