"""NumPy kernels that run inside Spark tasks on bounded blocks of rows."""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A Similarity builds a Scorer from item features. The Scorer maps probe (query) features to a probe-by-item matrix.
Scorer = Callable[[pa.Array], np.ndarray]
Similarity = Callable[[pa.Array], Scorer]

# Process matrices in chunks of about this many elements so that they fit in the CPU cache.
_MAX_MATRIX_ELEMENTS = 1 << 18
# Probe batch sizes for cell selection and prefiltering. The latter must be a multiple of 8 for bit packing.
_CELL_SELECTION_ROWS = 128
_PREFILTER_ROWS = 2000
# Cells with more products than this, which duplicate vectors can cause, are scored in parts.
_PART_ROWS = 512


def to_matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .astype(dtype)
        .reshape(len(vectors), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def vector_cosines(items: pa.Array) -> Scorer:
    """Build a scorer for the cosine similarity between probe and item vectors, in double precision."""
    unit_vectors = np.ascontiguousarray(normalize_rows(to_matrix(items)).T)
    return lambda probes: normalize_rows(to_matrix(probes)) @ unit_vectors


def word_cosines(items: pa.Array) -> Scorer:
    """Build a scorer for bag-of-words cosine similarity. Pairs with no shared word score ``-inf``."""
    vocabulary, item_idx, word_idx, counts, item_norms = _count_words(items)
    dot = _make_sparse_dot_fn(vocabulary, item_idx, word_idx, counts, len(items))

    def score(probes: pa.Array) -> np.ndarray:
        dots, probe_norms = dot(probes)
        return np.divide(
            dots,
            np.outer(probe_norms, item_norms),
            out=np.full_like(dots, -np.inf),
            where=dots > 0,
        )

    return score


def shared_members(items: pa.Array) -> Scorer:
    """Build a scorer for the intersection size of probe and item sets. Disjoint sets score ``-inf``."""
    dot = _make_sparse_dot_fn(*_count_words(items)[:4], len(items))

    def score(probes: pa.Array) -> np.ndarray:
        overlap, _ = dot(probes)
        return np.where(overlap > 0, overlap, -np.inf)

    return score


def mean_word_weights(items: pa.Array) -> Scorer:
    """Build a scorer that adds each item's ``base`` to the mean of its ``weights`` over a probe's words.

    Words missing from the item's ``words`` have weight 0.
    """
    words, weights, base = (
        pc.struct_field(items, name) for name in ("words", "weights", "base")
    )
    encoded = pc.dictionary_encode(pc.list_flatten(words))
    entries = (
        _list_parent_indices(words),
        encoded.indices.to_numpy(),
        pc.list_flatten(weights).to_numpy(),
    )
    word_order = np.argsort(entries[1])
    dot = _make_sparse_dot_fn(
        encoded.dictionary, *[column[word_order] for column in entries], len(items)
    )

    def score(probes: pa.Array) -> np.ndarray:
        return (
            base.to_numpy()
            + dot(probes)[0]
            / np.maximum(pc.list_value_length(probes).to_numpy(), 1)[:, None]
        )

    return score


def find_top_k_matches(
    probes: pa.Table,
    item_blocks: Iterable[pa.Table | pa.RecordBatch],
    similarity: Similarity,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the candidates from each item block that can still be in each probe's top ``k``.

    A probe with a ``category`` only matches items in that category. Items in its optional ``known`` list are excluded.
    ``grade`` is the similarity scaled by 1e9 and rounded to an integer; ties are broken by ascending ``productid``.
    """
    probe_ids = probes["probe"].combine_chunks()
    features = probes["features"].combine_chunks()
    categories = pc.dictionary_encode(probes["category"].combine_chunks())
    probe_groups = _group_rows_by_code(categories.indices.fill_null(-1).to_numpy())
    thresholds = np.full(len(probes), -np.inf)
    known = probes["known"].combine_chunks() if "known" in probes.column_names else None

    def select_top_k(
        scorer: Scorer, ids: pa.Array, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = scorer(features.take(rows))
        return _top_k_columns(
            (
                scores
                if known is None
                else _mask_excluded_ids(scores, known.take(rows), ids)
            ),
            k,
        )

    for block in item_blocks:
        items = pa.table(block).sort_by("productid")
        item_groups = _group_rows_by_code(
            pc.index_in(items["category"], categories.dictionary)
            .fill_null(-2)
            .to_numpy()
        )
        item_groups[-1] = np.arange(len(items))
        for code in probe_groups.keys() & item_groups.keys() if len(items) else ():
            ids, candidates = (
                items[name].take(item_groups[code]).combine_chunks()
                for name in ("productid", "features")
            )
            rows, scorer, step = (
                probe_groups[code],
                similarity(candidates),
                max(1, _MAX_MATRIX_ELEMENTS // len(ids)),
            )
            results = [
                select_top_k(scorer, ids, rows[start : start + step])
                for start in range(0, len(rows), step)
            ]
            top_idx, scores = (np.concatenate(parts) for parts in zip(*results))
            quantized = _quantize_scores(scores)
            thresholds[rows] = np.maximum(thresholds[rows], quantized[:, -1])
            is_candidate = np.isfinite(quantized) & (
                quantized >= thresholds[rows, None]
            )
            yield pa.record_batch(
                {
                    "probe": probe_ids.take(rows[np.nonzero(is_candidate)[0]]),
                    "productid": ids.take(top_idx[is_candidate]),
                    "similarity": scores[is_candidate],
                    "grade": quantized[is_candidate].astype(np.int64),
                }
            )


def find_nearest_cells(
    centroids: np.ndarray,
    empty_cells: list[int],
    k: int,
    vectors: pa.Array,
    allowed_cells: pa.Array | None = None,
) -> pa.Array:
    """Return each vector's ``k`` nearest non-empty cells, restricted to its ``allowed_cells`` if given.

    Cells are ordered nearest first. Lists are padded with -1 when too few cells are eligible.
    """
    k = min(k, len(centroids))
    nearest = np.empty((len(vectors), k), np.int32)
    step = max(64, _MAX_MATRIX_ELEMENTS // len(centroids))
    for start in range(0, len(vectors), step):
        scores = (
            normalize_rows(to_matrix(vectors.slice(start, step))).astype(np.float32)
            @ centroids.T
        )
        scores[:, empty_cells] = -np.inf
        if allowed_cells is not None:
            cells = allowed_cells.slice(start, step)
            is_excluded = np.ones(scores.shape, bool)
            is_excluded[
                _list_parent_indices(cells), pc.list_flatten(cells).to_numpy()
            ] = False
            scores[is_excluded] = -np.inf
        top_idx = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        top_idx = np.take_along_axis(
            top_idx, np.argsort(-np.take_along_axis(scores, top_idx, 1), axis=1), 1
        )
        nearest[start : start + step] = np.where(
            np.isfinite(np.take_along_axis(scores, top_idx, 1)), top_idx, -1
        )
    return to_list_array(nearest)


def assign_probe_cells(
    probes: pa.Table,
    cells: pa.Table,
    centroids: np.ndarray,
    num_regions: int,
    num_cells: int,
    cells_per_shard: int,
) -> Iterator[pa.RecordBatch]:
    """Route each probe to the shards holding its ``num_cells`` nearest cells in its ``num_regions`` nearest regions.

    Yields one row per probe and shard. A shard (``shelf``) holds ``cells_per_shard`` cells with consecutive ``number``
    values, and ``itinerary`` is a bitmask of the cells to search in it. Cell IDs are stored in ``productid``; ties
    between cells are broken by ascending ID.
    """
    probes = probes.select(["probe", "category", "features"]).combine_chunks()
    cells = cells.sort_by("productid")
    for rows, cell_rows in _match_rows_by_category(
        probes["category"].fill_null(""), cells["category"]
    ):
        vectors = probes["features"].take(rows).combine_chunks()
        cell_vectors = normalize_rows(to_matrix(cells["features"].take(cell_rows)))
        cell_shards, cell_offsets = np.divmod(
            cells["number"].to_numpy()[cell_rows], cells_per_shard
        )
        region_ids, region_idx = np.unique(
            cells["region"].to_numpy()[cell_rows], return_inverse=True
        )
        nearest_regions = to_matrix(
            find_nearest_cells(centroids[region_ids], [], num_regions, vectors),
            np.int32,
        )
        # Batch probes by nearest region, since they also share most of their other regions.
        for chunk in _chunk_rows(
            np.argsort(nearest_regions[:, 0]), _CELL_SELECTION_ROWS
        ):
            region_mask = np.zeros((len(chunk), len(region_ids)), bool)
            np.put_along_axis(region_mask, nearest_regions[chunk], True, 1)
            candidates = np.flatnonzero(region_mask.any(axis=0)[region_idx])
            quantized = _quantize_scores(
                normalize_rows(to_matrix(vectors.take(chunk)))
                @ cell_vectors[candidates].T
            )
            quantized[~region_mask.take(region_idx[candidates], axis=1)] = -np.inf
            shard_ids, candidate_shard_idx = np.unique(
                cell_shards[candidates], return_inverse=True
            )
            cell_mask = np.zeros(
                (len(chunk), len(shard_ids), 64 * math.ceil(cells_per_shard / 64)), bool
            )
            cell_mask[:, candidate_shard_idx, cell_offsets[candidates]] = _top_k_mask(
                quantized, num_cells
            )
            bitmasks = np.packbits(cell_mask, axis=2).view(np.int64)
            probe_idx, shard_idx = np.nonzero(bitmasks.any(axis=2))
            routed = probes.take(rows[chunk[probe_idx]]).append_column(
                "shelf", pa.array(shard_ids[shard_idx])
            )
            yield from routed.append_column(
                "itinerary", to_list_array(bitmasks[probe_idx, shard_idx])
            ).to_batches()


def best_on_shelf(
    probes: pa.Table, items: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top ``k`` items in a shard by cosine similarity.

    Only cells whose offset (``place``) is set in the probe's ``itinerary`` bitmask are searched. Category filters,
    ``known`` exclusions and ties are handled as in ``find_top_k_matches``.
    """
    vectors = items["features"].combine_chunks()
    for rows, item_rows in _match_rows_by_category(
        probes["category"], items["category"]
    ):
        item_rows = item_rows[
            pc.sort_indices(items["productid"].take(item_rows)).to_numpy()
        ]
        ids, cell_offsets = (
            items["productid"].take(item_rows).combine_chunks(),
            items["place"].to_numpy()[item_rows],
        )
        features, cell_masks = (
            probes[name].take(rows).combine_chunks()
            for name in ("features", "itinerary")
        )
        has_known = "known" in probes.column_names
        known = (
            probes["known"].take(rows).combine_chunks()
            if has_known
            else pa.nulls(len(rows), pa.list_(ids.type))
        )
        parts = [
            part
            for cell in _group_rows_by_code(cell_offsets).values()
            for part in _chunk_rows(cell, _PART_ROWS)
        ]
        vectors_f32 = [
            normalize_rows(to_matrix(vectors.take(item_rows[part]))).astype(np.float32)
            for part in parts
        ]
        probe_masks = _prefilter_candidates(
            features, cell_masks, known, ids, cell_offsets, parts, vectors_f32, k
        )

        best_idx = np.zeros((len(rows), k), np.int64)
        best_scores = np.full((len(rows), k), -np.inf)
        for part, mask in zip(parts, probe_masks):
            scorer = vector_cosines(vectors.take(item_rows[part]))
            part_ids = ids.take(part)
            for chunk in _chunk_rows(
                np.flatnonzero(np.unpackbits(mask).view(bool)),
                _MAX_MATRIX_ELEMENTS // len(part),
            ):
                idx, scores = _top_k_columns(
                    _mask_excluded_ids(
                        scorer(features.take(chunk)), known.take(chunk), part_ids
                    ),
                    k,
                )
                idx = np.hstack([best_idx[chunk], part[idx]])
                scores = np.hstack([best_scores[chunk], scores])
                order = np.lexsort((idx, -_quantize_scores(scores)))[:, :k]
                best_idx[chunk], best_scores[chunk] = np.take_along_axis(
                    idx, order, 1
                ), np.take_along_axis(scores, order, 1)
        is_valid = np.isfinite(best_scores)
        yield pa.record_batch(
            {
                "probe": probes["probe"]
                .combine_chunks()
                .take(rows[np.nonzero(is_valid)[0]]),
                "productid": ids.take(best_idx[is_valid]),
                "similarity": best_scores[is_valid],
                "grade": _quantize_scores(best_scores[is_valid]).astype(np.int64),
            }
        )


def sort_by_similarity(vectors: np.ndarray) -> np.ndarray:
    """Reorder rows so similar vectors are close together, by recursively bisecting along the principal component."""
    if len(vectors) <= 2:
        return vectors
    centred = np.nan_to_num(vectors - vectors.mean(axis=0))
    order = np.argsort(
        centred @ np.linalg.svd(centred, full_matrices=False)[2][0], kind="stable"
    )
    return np.concatenate(
        [sort_by_similarity(vectors[half]) for half in np.array_split(order, 2)]
    )


def sum_vectors_by_cell(
    blocks: Iterable[pa.Array], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the normalized vectors by nearest centroid and yield the sums as indexed matrix rows."""
    sums = np.zeros(centroids.shape)
    is_populated = np.zeros(len(centroids), bool)
    for vectors in blocks:
        cells = find_nearest_cells(centroids, [], 1, vectors).flatten().to_numpy()
        np.add.at(sums, cells, normalize_rows(to_matrix(vectors)))
        is_populated[cells] = True
    yield _to_matrix_batch(np.flatnonzero(is_populated), sums[is_populated])


def distinct_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Normalize and deduplicate vectors for use as initial centroids."""
    return np.unique(normalize_rows(to_matrix(vectors)).astype(np.float32), axis=0)


def cluster_into_cells(products: pa.Table, cell_size: int, iterations: int) -> pa.Table:
    """Assign the products of one ``region`` to k-means cells.

    The ``cell`` ID is the ``productid`` of the member with the lowest ``draw``. Centroids are appended as rows with
    a null ``productid``: one per category in each cell, and one with an empty-string category.
    """
    products = products.sort_by([("draw", "ascending"), ("productid", "ascending")])
    vectors = products["embedding"].combine_chunks()
    centroids = distinct_unit_vectors(vectors[: math.ceil(len(vectors) / cell_size)])
    for _ in range(iterations):
        (sums,) = sum_vectors_by_cell([vectors], centroids)
        centroids = normalize_rows(to_matrix(sums["values"])).astype(np.float32)
    labels = find_nearest_cells(centroids, [], 1, vectors).flatten().to_numpy()
    _, first_rows, cell_idx = np.unique(labels, return_index=True, return_inverse=True)
    postings = products.select(["region", "productid", "category", "embedding"])
    postings = postings.append_column(
        "cell", products["productid"].take(first_rows[cell_idx])
    )

    categories = pa.concat_arrays(
        [
            products["category"].combine_chunks().fill_null(""),
            pa.repeat("", len(first_rows)),
        ]
    )
    cell_categories = pa.table(
        {"first": np.append(first_rows[cell_idx], first_rows), "category": categories}
    )
    deduped = cell_categories.group_by(
        cell_categories.column_names, use_threads=False
    ).aggregate([])
    cell_rows = (
        postings.select(["region", "cell"])
        .take(deduped["first"])
        .append_column("category", deduped["category"])
    )
    cell_vectors = to_list_array(centroids[labels[deduped["first"].to_numpy()]]).cast(
        vectors.type
    )
    return pa.concat_tables(
        [postings, cell_rows.append_column("embedding", cell_vectors)],
        promote_options="default",
    )


def word_moments(
    blocks: Iterable[pa.Array], known: pa.Array, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Accumulate the TF-IDF Gram matrix (X.T @ X) over blocks of word lists and yield it as indexed matrix rows."""
    gram = np.zeros((len(known), len(known)))
    for texts in (
        block.slice(start, len(known))
        for block in blocks
        for start in range(0, len(block), len(known))
    ):
        row_idx, word_idx, tfidf = _compute_tfidf(texts, known, weights)
        dense = np.zeros((len(texts), len(known)))
        dense[row_idx, word_idx] = tfidf
        gram += dense.T @ dense
    if gram.any():
        yield _to_matrix_batch(range(len(known)), gram)


def add_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum matrix rows by row index, keeping only the running sums in memory."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row_idx, values in zip(
            batch["row"].to_pylist(), to_matrix(batch["values"])
        ):
            sums[row_idx] = sums.get(row_idx, 0) + values
    if sums:
        yield _to_matrix_batch(sums, np.stack(list(sums.values())))


def embed_word_lists(
    texts: pa.Array, known: pa.Array, weights: np.ndarray, word_vectors: np.ndarray
) -> pa.Array:
    """Embed each text as the L2-normalized, TF-IDF-weighted sum of its word vectors.

    A zero sum falls back to the first basis vector.
    """
    row_idx, word_idx, tfidf = _compute_tfidf(texts, known, weights)
    sums = np.stack(
        [
            np.bincount(row_idx, tfidf * dim[word_idx], len(texts))
            for dim in word_vectors.T
        ],
        axis=1,
    )
    sums[np.linalg.norm(sums, axis=1) == 0, 0] = 1
    return to_list_array(normalize_rows(sums).astype(np.float32))


def compute_local_components(edges: pa.Table) -> pa.Table:
    """Find the connected components of a block of edges, linking each non-root ``node`` to its component's min ID."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ids = pc.unique(endpoints).sort()
    left, right = np.split(pc.index_in(endpoints, ids).to_numpy(), 2)
    root = np.arange(len(ids))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    (children,) = np.nonzero(root != np.arange(len(ids)))
    return pa.table({"node": ids.take(children), "parent": ids.take(root[children])})


def resolve_local_routes(routes: pa.Table) -> pa.Table:
    """Append each source's shortest path to a target with non-null ``stock``, using only the routes in this block."""
    predecessors = defaultdict(list)
    heap = []
    shortest = {}
    for source, target, hops, stock in zip(
        *routes.select(["source", "target", "hops", "stock"]).to_pydict().values()
    ):
        if stock is None:
            predecessors[target].append((source, hops))
        else:
            heapq.heappush(heap, (hops, target, stock, source))
    while heap:
        hops, target, stock, source = heapq.heappop(heap)
        if source not in shortest:
            shortest[source] = {
                "source": source,
                "target": target,
                "hops": hops,
                "stock": stock,
                "is_new": True,
            }
            for predecessor, edge_hops in predecessors[source]:
                heapq.heappush(heap, (hops + edge_hops, target, stock, predecessor))
    return pa.concat_tables(
        [routes, pa.Table.from_pylist(list(shortest.values()), routes.schema)]
    )


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of ``batch_size`` rows. The last table may be smaller."""
    pending = None
    for batch in batches:
        pending = (
            pa.table(batch)
            if pending is None
            else pa.concat_tables([pending, pa.table(batch)])
        )
        while len(pending) >= batch_size:
            yield pending.slice(0, batch_size)
            pending = pending.slice(batch_size)
    if pending is not None and len(pending):
        yield pending


def _to_matrix_batch(row_indices: Iterable[int], values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"row": np.fromiter(row_indices, np.int32), "values": to_list_array(values)}
    )


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    scaled = scores * 1e9
    scaled += 0.5
    return np.floor(scaled, out=scaled)


def _mask_excluded_ids(
    scores: np.ndarray, excluded_ids: pa.Array, ids: pa.Array
) -> np.ndarray:
    """Set scores to ``-inf`` in place wherever the column's ID is in the row's ``excluded_ids`` list."""
    columns = pc.index_in(pc.list_flatten(excluded_ids), ids).fill_null(-1).to_numpy()
    scores[
        _list_parent_indices(excluded_ids.fill_null([]))[columns >= 0],
        columns[columns >= 0],
    ] = -np.inf
    return scores


def _top_k_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` column indices and scores, ranked by quantized score and then by lowest index."""
    quantized = _quantize_scores(scores)
    rows = np.arange(len(scores))
    top_columns = []
    top_scores = []
    # One iteration past the column count yields -inf, which is enough to signal fewer than ``k`` candidates.
    for _ in range(min(k, scores.shape[1] + 1)):
        best_idx = quantized.argmax(axis=1)
        top_columns.append(best_idx)
        top_scores.append(scores[rows, best_idx])
        quantized[rows, best_idx] = scores[rows, best_idx] = -np.inf
    return np.stack(top_columns, axis=1), np.stack(top_scores, axis=1)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of each row's top ``k`` finite scores, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = (scores == threshold) & np.isfinite(threshold)
    return is_above | (
        is_tied
        & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= k - is_above.sum(axis=1, keepdims=True)
        )
    )


def _prefilter_candidates(
    features: pa.Array,
    cell_masks: pa.Array,
    known: pa.Array,
    ids: pa.Array,
    cell_offsets: np.ndarray,
    parts: list[np.ndarray],
    vectors_f32: list[np.ndarray],
    k: int,
) -> np.ndarray:
    """Return a bitmask per cell part, marking the probes that search it and may have a top-``k`` match in it.

    Parts are scored in single precision using the unit vectors in ``vectors_f32``. A part is pruned only if ``k``
    other parts with no ``known`` products each contain an item that exceeds its best score by more than the
    rounding tolerance.
    """
    item_to_part = np.empty(len(ids), np.int64)
    item_to_part[np.concatenate(parts)] = np.repeat(
        np.arange(len(parts)), [len(part) for part in parts]
    )
    byte_idx, bit_idx = np.divmod(cell_offsets[[part[0] for part in parts]], 8)
    part_bits = (128 >> bit_idx).astype(np.uint8)[:, None]
    probe_masks = []
    for start in range(0, len(features), _PREFILTER_ROWS):
        vectors, masks, excluded = (
            column.slice(start, _PREFILTER_ROWS)
            for column in (features, cell_masks, known)
        )
        unit_vectors = normalize_rows(to_matrix(vectors)).astype(np.float32)
        is_searched = (
            np.ascontiguousarray(to_matrix(masks, np.int64).view(np.uint8).T)[byte_idx]
            & part_bits
        ) > 0
        max_scores = np.full(
            (max(len(parts), k), len(unit_vectors)), -np.inf, np.float32
        )
        for part in np.flatnonzero(is_searched.any(axis=1)):
            (rows,) = is_searched[part].nonzero()
            max_scores[part, rows] = (
                vectors_f32[part] @ unit_vectors.take(rows, axis=0).T
            ).max(axis=0)
        bounds = max_scores.T.copy()
        excluded_idx = (
            pc.index_in(pc.list_flatten(excluded), ids).fill_null(-1).to_numpy()
        )
        bounds[
            _list_parent_indices(excluded)[excluded_idx >= 0],
            item_to_part[excluded_idx[excluded_idx >= 0]],
        ] = -np.inf
        bounds.sort(axis=1)
        thresholds = (
            bounds[:, -k] - 4 * unit_vectors.shape[1] * np.finfo(np.float32).eps
        )
        probe_masks.append(
            np.packbits(is_searched & ~(max_scores[: len(parts)] < thresholds), axis=1)
        )
    return np.hstack(probe_masks)


def _match_rows_by_category(
    probe_col: pa.ChunkedArray, item_col: pa.ChunkedArray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (probe rows, item rows) for each category on both sides. A null probe category matches all items."""
    encoded = pc.dictionary_encode(probe_col.combine_chunks())
    item_groups = _group_rows_by_code(
        pc.index_in(item_col, encoded.dictionary).fill_null(-2).to_numpy()
    ) | {-1: np.arange(len(item_col))}
    probe_groups = _group_rows_by_code(encoded.indices.fill_null(-1).to_numpy())
    return [
        (rows, item_groups[code])
        for code, rows in probe_groups.items()
        if len(item_groups.get(code, ()))
    ]


def _chunk_rows(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _group_rows_by_code(codes: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    unique_codes, starts = np.unique(codes[order], return_index=True)
    return dict(zip(unique_codes.tolist(), np.split(order, starts[1:])))


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _make_sparse_dot_fn(
    vocabulary: pa.Array,
    item_idx: np.ndarray,
    word_idx: np.ndarray,
    values: np.ndarray,
    items: int,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns the probe-item dot products and the L2 norms for probe word lists.

    Item entries must be sorted by word. They form an inverted index, so each word only updates the probes and items
    that contain it.
    """
    offsets = np.searchsorted(word_idx, np.arange(len(vocabulary) + 1))

    def dot(probes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        probe_vocab, probe_idx, probe_word_idx, counts, norms = _count_words(probes)
        probe_offsets = np.searchsorted(probe_word_idx, np.arange(len(probe_vocab) + 1))
        vocab_map = pc.index_in(vocabulary, probe_vocab).fill_null(-1).to_numpy()
        dots = np.zeros((len(probes), items))
        for i in np.flatnonzero(vocab_map >= 0):
            probe_slice = slice(*probe_offsets[vocab_map[i] : vocab_map[i] + 2])
            item_slice = slice(*offsets[i : i + 2])
            dots[probe_idx[probe_slice, None], item_idx[item_slice]] += (
                counts[probe_slice, None] * values[item_slice]
            )
        return dots, norms

    return dot


def _count_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, the sparse (row, word, count) arrays sorted by word, and each row's L2 norm."""
    encoded = pc.dictionary_encode(pc.list_flatten(texts))
    flat_idx = encoded.indices.to_numpy().astype(np.int64) * len(
        texts
    ) + _list_parent_indices(texts)
    unique_idx, counts = np.unique(flat_idx, return_counts=True)
    word_idx, row_idx = np.divmod(unique_idx, len(texts))
    return (
        encoded.dictionary,
        row_idx,
        word_idx,
        counts,
        np.sqrt(np.bincount(row_idx, counts**2, len(texts))),
    )


def _compute_tfidf(
    texts: pa.Array, known: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row, word, TF-IDF) arrays over the ``known`` vocabulary, L2-normalized per text.

    Every text also gets a bias term: word 0 with weight 1. Entries are sorted by row and word, so sums over them do
    not depend on the other texts in the block.
    """
    word_idx = pc.index_in(pc.list_flatten(texts), known).fill_null(0).to_numpy()
    bias_idx = np.arange(len(texts)) * len(known)
    flat_idx, counts = np.unique(
        np.concatenate([_list_parent_indices(texts) * len(known) + word_idx, bias_idx]),
        return_counts=True,
    )
    row_idx, word_idx = np.divmod(flat_idx, len(known))
    tfidf = np.where(word_idx > 0, np.log1p(counts) * weights[word_idx], 0)
    norms = np.sqrt(np.bincount(row_idx, tfidf**2, len(texts)))
    return (
        row_idx,
        word_idx,
        np.where(word_idx > 0, tfidf / np.where(norms > 0, norms, 1)[row_idx], 1),
    )
