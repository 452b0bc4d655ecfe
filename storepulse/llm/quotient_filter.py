"""A counting quotient filter, based on Pandey et al., "A General-Purpose Counting Filter" (2017)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from storepulse.llm.blocks import is_run_start

FILTER_FIELDS = "remainder_bits int, occupieds binary, run_ends binary, remainders binary, counts binary"


class QuotientFilter(NamedTuple):
    """An immutable multiset of fingerprints that is built in bulk and can be read or merged.

    A fingerprint's high bits (the quotient) set a bit in ``occupieds``. Its remainder and count are stored in a slot
    of that quotient's run, in ascending order. ``run_ends`` marks the last slot of each run, so the n-th occupied
    quotient maps to the n-th run. There are no later inserts, so empty slots between runs are omitted.
    """

    remainder_bits: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """Build a filter from one or more non-negative fingerprints, summing the counts of duplicates."""
        order = np.argsort(fingerprints, kind="stable")
        run_starts = np.flatnonzero(is_run_start(fingerprints[order]))
        distinct = fingerprints[order[run_starts]]
        totals = np.add.reduceat(counts[order], run_starts)
        remainder_bits = max(
            int(distinct[-1]).bit_length() - len(distinct).bit_length(), 0
        )
        quotients, remainders = np.divmod(distinct, 1 << remainder_bits)
        occupieds = np.packbits(np.bincount(quotients) > 0).tobytes()
        run_ends = np.packbits(np.roll(is_run_start(quotients), -1)).tobytes()
        return cls(
            remainder_bits,
            occupieds,
            run_ends,
            _pack_ints(remainders),
            _pack_ints(totals),
        )

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge filters of any size. This is lossless, because bits only move from remainders to quotients.

        Each filter returns its fingerprints in order, and the stable sort in ``build`` merges these sorted runs.
        """
        fingerprints, counts = zip(*[qf.items() for qf in filters])
        return cls.build(np.concatenate(fingerprints), np.concatenate(counts))

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.repeat(
            _set_bit_positions(self.occupieds),
            np.diff(_set_bit_positions(self.run_ends), prepend=-1),
        )
        n_slots = len(quotients)
        return quotients << self.remainder_bits | _unpack_ints(
            self.remainders, n_slots
        ), _unpack_ints(self.counts, n_slots)


def _set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _pack_ints(values: np.ndarray) -> bytes:
    """Serialise integers as little-endian, using the smallest byte width that fits the largest value."""
    width = (int(values.max()).bit_length() + 7) // 8
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack_ints(packed: bytes, count: int) -> np.ndarray:
    padded = np.zeros((count, 8), np.uint8)
    width = len(packed) // count
    padded[:, :width] = np.frombuffer(packed, np.uint8).reshape(count, width)
    return padded.view("<i8").ravel()
