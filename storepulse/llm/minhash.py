"""MinHash on a block of texts: one-permutation signatures, LSH buckets, and exact verification of candidate stars."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, takewhile

import numpy as np
import pyarrow as pa

from storepulse.llm.blocks import (
    BLOCK_BYTES,
    RaggedArray,
    to_struct_array,
    combine,
    factorize_hashes,
    is_run_start,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``. They are candidates if
    they agree on all ``rows`` values in any of the ``bands``. A task processes about ``block_bytes`` of text at a time.
    """

    shingle: Callable[[pa.Array], RaggedArray]
    percent: int
    bands: int
    rows: int
    block_bytes: int = BLOCK_BYTES

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def links(self, overlap, size, other_size):
        """Check whether two sets sharing ``overlap`` shingles meet the Jaccard threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def signer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function mapping texts to ``n_shingles`` and ``buckets`` (one per band, none without shingles)."""
        probe_order = build_probe_order(self.bands * self.rows)

        def compute_buckets(texts: pa.Array) -> pa.Array:
            shingle_sets = self.shingle(texts).as_sets()
            has_shingles = shingle_sets.lengths > 0
            signatures = compute_signatures(
                RaggedArray(shingle_sets.values, shingle_sets.lengths[has_shingles]),
                probe_order,
            )
            buckets = combine(
                *np.hsplit(signatures, self.rows),
                np.arange(self.bands, dtype=np.uint64),
            )
            bucket_lists = RaggedArray(
                buckets.ravel().view(np.int64), has_shingles * self.bands
            )
            return to_struct_array(
                n_shingles=shingle_sets.lengths, buckets=bucket_lists.to_arrow()
            )

        return compute_buckets


def build_probe_order(n_bins: int) -> np.ndarray:
    """Build a pseudorandom probe sequence for each bin. Row n holds the bin that each bin probes on attempt n."""
    bin_ids = np.arange(n_bins, dtype=np.uint64)
    return np.argsort(combine(*np.meshgrid(bin_ids, bin_ids)), axis=0)


def compute_signatures(
    shingle_sets: RaggedArray, probe_order: np.ndarray
) -> np.ndarray:
    """Compute one MinHash signature row for each non-empty set.

    Follows Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing". Each shingle is hashed once;
    the hash selects a bin, and each bin keeps its minimum hash. An empty bin copies the first originally non-empty
    bin in its probe order, so it has the same collision probability as any other bin.
    """
    n_bins = len(probe_order)
    min_hashes = np.full(len(shingle_sets.lengths) * n_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        min_hashes,
        shingle_sets.rows() * n_bins + hash_to_bucket(shingle_sets.values, n_bins),
        shingle_sets.values,
    )
    dense = min_hashes.copy()
    empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
    empty_bins = empty_indices % n_bins
    for probe_offsets in probe_order - np.arange(n_bins):
        if not len(empty_indices):
            break
        dense[empty_indices] = probed = min_hashes[
            empty_indices + probe_offsets[empty_bins]
        ]
        still_empty = np.flatnonzero(probed == _EMPTY_BIN)
        empty_indices = empty_indices[still_empty]
        empty_bins = empty_bins[still_empty]
    return dense.reshape(-1, n_bins)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each unsigned hash to one of ``n_buckets`` equal-width ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def verify_star_candidates(candidates: pa.Table, config: LshConfig) -> pa.RecordBatch:
    """Compare each hub with the rest of its ``tile`` by exact Jaccard, and return the edges that merge components.

    Each iteration processes the next hub of every tile in the block. After iterations 1, 2, 4, ..., data that can no
    longer produce an edge is pruned: shingles unique to one component, and candidates with too few shared shingles.
    """
    tile = np.cumsum(is_run_start(candidates["tile"].to_numpy())) - 1
    component = candidates["component"].to_numpy()
    shingle_sets, _ = factorize_hashes(
        config.shingle(candidates["text"].combine_chunks()), tile
    ).tally()
    label = factorize_hashes(
        RaggedArray(component.astype(np.uint64), np.ones_like(tile)), tile
    ).values
    size = shingle_sets.lengths
    n_codes = shingle_sets.values.max() + 1
    min_size = np.minimum.reduceat(size, np.flatnonzero(is_run_start(tile)))[tile]

    pending_hubs, sources, targets = (
        np.flatnonzero(candidates["is_hub"].to_numpy()),
        [tile[:0]],
        [tile[:0]],
    )
    pending_hubs = pending_hubs[np.lexsort((size[pending_hubs], tile[pending_hubs]))]
    for iteration in takewhile(lambda _: len(pending_hubs), count(1)):
        is_next = is_run_start(tile[pending_hubs])
        hub_by_tile = np.full(tile[-1] + 1, -1)
        hub_by_tile[tile[pending_hubs[is_next]]] = pending_hubs[is_next]
        hub, pending_hubs = hub_by_tile[tile], pending_hubs[~is_next]

        hub_shingles = shingle_sets.values[
            np.repeat(hub == np.arange(len(hub)), shingle_sets.lengths)
        ]
        overlap = shingle_sets.sums(_is_in(shingle_sets.values, hub_shingles, n_codes))
        matches = np.flatnonzero(
            (hub >= 0) & (label != label[hub]) & config.links(overlap, size, size[hub])
        )
        matches = matches[np.unique(label[matches], return_index=True)[1]]
        sources.append(component[matches])
        targets.append(component[hub[matches]])
        label_map = np.arange(len(label))
        label_map[label[matches]] = label[hub[matches]]
        label = label_map[label]

        if len(pending_hubs) and iteration.bit_count() == 1:
            shingle_sets = _keep_shared_shingles(shingle_sets, label, n_codes)
            can_match = config.links(
                shingle_sets.lengths, size, np.maximum(shingle_sets.lengths, min_size)
            )
            pending_hubs = pending_hubs[can_match[pending_hubs]]
            shingle_sets = shingle_sets.where(
                np.repeat(
                    can_match & np.isin(tile, tile[pending_hubs]), shingle_sets.lengths
                )
            )
    return pa.record_batch(
        {"source": np.concatenate(sources), "target": np.concatenate(targets)}
    )


def _keep_shared_shingles(
    sets: RaggedArray, label: np.ndarray, n_codes: int
) -> RaggedArray:
    """Drop the shingles that occur under only one ``label``. All shingle codes must be less than ``n_codes``."""
    value_labels = np.repeat(label, sets.lengths)
    label_by_code = np.empty(n_codes, label.dtype)
    label_by_code[sets.values] = value_labels
    return sets.where(
        _is_in(
            sets.values,
            sets.values[label_by_code[sets.values] != value_labels],
            n_codes,
        )
    )


def _is_in(values: np.ndarray, test_values: np.ndarray, n_codes: int) -> np.ndarray:
    is_member = np.zeros(n_codes, bool)
    is_member[test_values] = True
    return is_member[values]
