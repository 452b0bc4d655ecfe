"""Tests for the encoders, and for exact and approximate search against a brute-force baseline."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.functions.text import words
from storepulse.operators import nearest, vector_index
from storepulse.operators.documents import hashed_words
from storepulse.operators.kernels import normalize_rows, vector_cosines, word_cosines
from storepulse.operators.nearest import find_top_matches
from storepulse.operators.vector_index import VectorIndex, product_neighbours
from storepulse.plans import search as jobs
from storepulse.sources.tables import read_table
from tests.support import make_df, rows, run_sql, settings, write_source_tables


def load_unit_vectors(source) -> dict[str, np.ndarray]:
    records = run_sql(
        source, "SELECT productid, embedding FROM product_vectors"
    ).to_pylist()
    nonzero_records = [row for row in records if any(row["embedding"])]
    return {
        row["productid"]: row["embedding"] / np.linalg.norm(row["embedding"])
        for row in nonzero_records
    }


def group_results_by_key(result_df) -> dict:
    matches_by_key = defaultdict(list)
    for key, rank, productid, score in rows(result_df):
        matches_by_key[key].append((productid, score))
        assert rank == len(matches_by_key[key])
    return matches_by_key


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request, sample_data, messy_store, empty_store) -> str:
    return {
        "sample": str(sample_data / "sf0.1"),
        "messy": messy_store,
        "empty": empty_store,
    }[request.param]


@pytest.mark.parametrize("kind", ["vectors", "words"])
def test_top_matches_are_independent_of_tiling_and_arrow_batch_size(
    spark, messy_store, kind
):
    if kind == "vectors":
        items_df = read_table(spark, messy_store, "product_vectors").withColumn(
            "features", F.col("embedding")
        )
    else:
        items_df = jobs.product_documents(spark, messy_store).withColumn(
            "features", words(F.col("document"))
        )
    probes_df = items_df.withColumns(
        {"probe": F.col("productid"), "category": F.nullif("category", F.lit("hiking"))}
    )

    def get_matches(**limits):
        similarity = vector_cosines if kind == "vectors" else word_cosines
        return rows(
            find_top_matches(probes_df, items_df, similarity, 3, **limits),
            "probe",
            "rank",
            "productid",
            "grade",
        )

    expected = get_matches()
    item_categories = [category for (category,) in rows(items_df, "category")]
    assert Counter(probe for probe, *_ in expected) == {
        probe: min(
            3, sum(category_filter in (None, category) for category in item_categories)
        )
        for probe, category_filter in rows(probes_df, "probe", "category")
    }
    assert len(item_categories) > 3 * 9, "the items must fill several tiles"
    assert get_matches(broadcast_probes=5, tile_rows=9) == expected
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert get_matches() == expected


def test_query_too_long_to_broadcast_is_not_truncated(spark, tmp_path):
    query = " ".join(f"w{n}" for n in range(9000)) + " zebra"
    calls = [{"call_id": 1, "tool": "search", "query": query}]
    metadata = [
        {"productid": "A", "name": "plain"},
        {"productid": "B", "name": "Zebra"},
    ]
    source = write_source_tables(tmp_path, tool_calls=calls, product_metadata=metadata)
    assert rows(jobs.text_search(spark, source), "rank", "productid") == [(1, "B")]


def test_approximate_search_returns_full_top_k_with_90_percent_recall(spark, source):
    exact = group_results_by_key(jobs.vector_search(spark, source).drop("category"))
    approximate = group_results_by_key(jobs.approx_vector_search(spark, source))
    assert {call_id: len(dict(m)) for call_id, m in approximate.items()} == {
        c: len(m) for c, m in exact.items()
    }
    hits = [
        productid in dict(exact[call_id])
        for call_id, matches in approximate.items()
        for productid, _ in matches
    ]
    assert sum(hits) >= 0.9 * len(hits)

    category_by_call = dict(
        rows(
            run_sql(
                source, "SELECT call_id, category FROM tool_calls WHERE category <> ''"
            )
        )
    )
    category_by_product = dict(
        rows(run_sql(source, "SELECT productid, category FROM product_vectors"))
    )
    for call_id in category_by_call.keys() & approximate.keys():
        assert {
            category_by_product[productid] for productid, _ in approximate[call_id]
        } == {category_by_call[call_id]}


def test_neighbour_lists_are_complete_and_sorted_with_85_percent_recall(spark, source):
    vectors = load_unit_vectors(source)
    matrix = np.array(list(vectors.values()))
    neighbours_by_product = group_results_by_key(
        jobs.approx_product_neighbours(spark, source)
    )
    assert neighbours_by_product.keys() == vectors.keys()
    hits = 0
    for productid, neighbours in neighbours_by_product.items():
        cosines = [
            vectors[productid] @ vectors[neighbour_id] for neighbour_id, _ in neighbours
        ]
        assert len(dict(neighbours).keys() - {productid}) == 5
        assert np.all(np.diff(cosines) <= 1e-12)
        assert np.allclose([score for _, score in neighbours], cosines, atol=0.0005001)
        hits += sum(
            cosine >= np.sort(matrix @ vectors[productid])[-6] - 1e-6
            for cosine in cosines
        )
    assert hits >= 0.85 * 5 * len(neighbours_by_product)


def test_duplicate_vectors_are_neighbours_of_each_other(spark, output):
    duplicates = [
        {"productid": f"C{n:03d}", "embedding": [1.0, 0.0]} for n in range(300)
    ]
    vectors_df = make_df(
        spark,
        "product_vectors",
        [*duplicates, {"productid": "D", "embedding": [0.0, 2.0]}],
    )
    neighbours_by_product = group_results_by_key(product_neighbours(vectors_df, output))
    assert len(neighbours_by_product) == 301
    assert neighbours_by_product["C001"] == [(f"C00{n}", 1.0) for n in (0, 2, 3, 4, 5)]
    assert neighbours_by_product["D"] == [(f"C00{n}", 0.0) for n in range(5)]


def test_approximate_search_handles_index_of_opposite_vectors(spark, tmp_path):
    vectors = [
        {"productid": f"P{n:02d}", "embedding": [(-1.0) ** n, 0.0]} for n in range(60)
    ]
    query = {"call_id": 1, "tool": "search", "query": "q", "embedding": [2.0, 0.0]}
    source = write_source_tables(
        tmp_path, product_vectors=vectors, query_vectors=[query], tool_calls=[query]
    )
    assert rows(jobs.approx_vector_search(spark, source)) == [
        (1, n + 1, f"P0{2 * n}", 1.0) for n in range(5)
    ]


def test_loaded_index_matches_built_index(spark, messy_store, output):
    built = VectorIndex.build(
        read_table(spark, messy_store, "product_vectors"), output, regions=4
    )
    loaded = VectorIndex.load(spark, output)
    assert np.array_equal(loaded.centroids, built.centroids)
    assert rows(loaded.postings) == rows(built.postings)
    nearest_regions = {
        pid: np.argmax(loaded.centroids @ vector)
        for pid, vector in load_unit_vectors(messy_store).items()
    }
    assert dict(rows(loaded.postings, "productid", "region")) == nearest_regions
    postings = rows(loaded.postings, "region", "cell", "category")
    expected_cells = {
        (region, cell, scope)
        for region, cell, category in postings
        for scope in ("", category or "")
    }
    assert rows(loaded.cells, "region", "cell", "category") == sorted(expected_cells)


def test_hashed_vectors_are_unit_length_and_closer_for_shared_words(spark):
    texts = [
        "light trail shoe",
        "Shoe, TRAIL light",
        "light trail boot",
        "leather office loafer",
    ]
    embeddings_df = hashed_words(
        spark.createDataFrame(enumerate(texts), "n int, text string"), "text"
    )
    vectors = np.array([vector for _, vector in rows(embeddings_df, "n", "embedding")])
    cosines = vectors @ vectors[0]
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    assert np.isclose(cosines[1], 1) and cosines[1] > cosines[2] > cosines[3]


def test_index_search_filters_by_query_category(spark, tmp_path, output):
    metadata = [
        {
            "productid": "A",
            "name": "Trail One",
            "description": "Light shoe",
            "attributes": ["light", None, "trail"],
        },
        {"productid": "B", "name": "Summit", "description": "Heavy boot"},
    ]
    base_call = {"tool": "search", "query": "light trail"}
    calls = [
        {"call_id": 0, "category": "hiking", **base_call},
        {"call_id": 1, "category": "ski", **base_call},
    ]
    inventory = [{"productid": "B", "category": "hiking"}]
    source = write_source_tables(
        tmp_path, product_metadata=metadata, inventory=inventory, tool_calls=calls
    )
    result_df = jobs.index_search(spark, source, output)
    assert rows(result_df, "call_id", "rank", "productid") == [
        (0, 1, "B"),
        (1, 1, "A"),
        (1, 2, "B"),
    ]
    assert rows(jobs.product_documents(spark, source), "productid", "document")[0][
        1
    ] == (
        "Trail One: Light shoe. Category: lifestyle. Price tier: budget. Priced at $0.00. Attributes: light, trail."
    )


def test_only_oversized_probe_is_tiled_and_only_within_its_category(spark, monkeypatch):
    original_top_matches = nearest.top_matches_by_cell
    tiled_pairs = []

    def spy_top_matches(probes_df, items_df, *args):
        tiled_pairs.extend(
            rows(
                probes_df.select("probe", "cell").join(items_df, "cell"),
                "probe",
                "productid",
            )
        )
        return original_top_matches(probes_df, items_df, *args)

    monkeypatch.setattr(nearest, "top_matches_by_cell", spy_top_matches)
    columns = "category string, features array<string>"
    items_df = spark.createDataFrame(
        [("A", "x", ["shoe"]), ("B", "y", ["shoe"])], f"productid string, {columns}"
    )
    probes_df = spark.createDataFrame(
        [(1, None, ["shoe"]), (2, "y", ["shoe"] * 9000)], f"probe int, {columns}"
    )
    assert rows(
        find_top_matches(probes_df, items_df, word_cosines, 5), "probe", "productid"
    ) == [(1, "A"), (1, "B"), (2, "B")]
    assert tiled_pairs == [(2, "B")]


def make_product_vectors_df(spark, vectors: np.ndarray):
    records = [
        {"productid": str(n), "embedding": vector}
        for n, vector in enumerate(vectors.tolist())
    ]
    return make_df(spark, "product_vectors", records)


def test_neighbour_search_has_90_percent_recall_on_unclustered_vectors(spark, output):
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(4000, 64)))
    cosines = vectors @ vectors.T
    top5_cutoffs = np.partition(cosines, -6)[:, -6]
    pairs = rows(
        product_neighbours(make_product_vectors_df(spark, vectors), output),
        "productid",
        "neighbour_id",
    )
    assert sum(
        cosines[int(a), int(b)] >= top5_cutoffs[int(a)] - 1e-6 for a, b in pairs
    ) >= 0.9 * 5 * len(vectors)


def test_probed_cell_count_is_constant_when_clustered_catalog_grows_tenfold(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    probed_cell_counts = []
    for size in (2000, 20_000):
        centres = rng.normal(size=(size // 50, 32)).repeat(50, axis=0)
        products_df = make_product_vectors_df(
            spark, centres + rng.normal(0, 0.2, centres.shape)
        )
        index = VectorIndex.build(products_df, str(tmp_path / str(size)))
        assert index.cells.count() > size / 150
        probed_cell_counts.append(
            index.visits_for(products_df.toDF("probe", "category", "features"), 5).cells
        )
    assert probed_cell_counts == [5, 5]


def test_cell_size_is_bounded_with_single_region(spark, output, monkeypatch):
    monkeypatch.setattr(vector_index, "_VECTORS_PER_SHARD", 1000)
    index = VectorIndex.build(
        make_product_vectors_df(
            spark, np.random.default_rng(0).normal(size=(6000, 16))
        ),
        output,
        regions=1,
    )
    cell_sizes = [size for _, size in rows(index.postings.groupBy("cell").count())]
    assert (
        sum(cell_sizes) == 6000 and max(cell_sizes) <= 2 * vector_index.VECTORS_PER_CELL
    )


def test_multi_region_search_filters_by_category_and_excludes_known_products(
    spark, output
):
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(6000, 8)))
    categories = np.arange(6000) % 3
    products_df = make_product_vectors_df(spark, vectors).withColumn(
        "category", (F.col("productid") % 3).cast("string")
    )
    probes_df = products_df.toDF("probe", "category", "features").where("probe < 200")
    ranked_ids = (
        np.argsort(
            -np.where(
                categories[:200, None] == categories, vectors[:200] @ vectors.T, -2
            )
        )
        .astype(str)
        .tolist()
    )
    known_pairs = [
        (str(n), productid) for n in range(200) for productid in ranked_ids[n][:8]
    ]
    known_df = spark.createDataFrame(known_pairs, "probe string, productid string")
    matches = rows(
        VectorIndex.build(products_df, output, regions=30).search(
            probes_df, 5, known=known_df
        ),
        "probe",
        "productid",
    )
    assert len(set(matches)) == 1000 and set(matches).isdisjoint(known_pairs)
    assert all(int(probe) % 3 == int(productid) % 3 for probe, productid in matches)
    assert (
        sum(productid in ranked_ids[int(probe)][8:13] for probe, productid in matches)
        >= 950
    )


def count_shuffled_rows(job) -> int:
    """Run the job and return the total number of probe and product rows shuffled into tiles."""
    original_spread, row_counts = nearest.spread, []

    def spy_spread(tiles_df, *keys):
        row_counts.append(tiles_df.count())
        return original_spread(tiles_df, *keys)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(nearest, "spread", spy_spread)
        job()
    return sum(row_counts)


def test_probing_all_cells_shuffles_at_most_ten_rows_per_product(
    spark, output, monkeypatch
):
    monkeypatch.setattr(
        VectorIndex, "visits_for", lambda *_: vector_index.ProbeLimits(1, 1000)
    )
    products_df = make_product_vectors_df(
        spark, np.random.default_rng(0).normal(size=(6000, 16))
    )
    assert (
        count_shuffled_rows(lambda: product_neighbours(products_df, output))
        <= 10 * 6000
    )


def test_excluding_known_products_does_not_inflate_shuffle(spark, output, monkeypatch):
    monkeypatch.setattr(
        VectorIndex, "visits_for", lambda *_: vector_index.ProbeLimits(1, 1000)
    )
    products_df = make_product_vectors_df(
        spark, np.random.default_rng(0).normal(size=(3000, 16))
    )
    index = VectorIndex.build(products_df, output)
    probes_df = products_df.toDF("probe", "category", "features")
    known_df = probes_df.select(
        "probe", F.explode(F.lit([str(n) for n in range(100)])).alias("productid")
    )
    assert (
        count_shuffled_rows(
            lambda: index.search(probes_df, 10, by_category=False, known=known_df)
        )
        <= 10 * 3000
    )


def test_probing_all_cells_matches_exact_search_with_small_partitions(
    spark, output, monkeypatch, many_partitions
):
    for name, value in {
        "_ZONE_BITS": 1,
        "_ZONE_TILE_CELLS": 3,
        "_SHELF_VECTORS": 300,
    }.items():
        monkeypatch.setattr(vector_index, name, value)
    monkeypatch.setattr(
        VectorIndex, "visits_for", lambda *_: vector_index.ProbeLimits(6, 1000)
    )
    vectors = np.random.default_rng(0).integers(1, 5, size=(2500, 5)).astype(float)
    vectors[::3] = vectors[0]
    products_df = make_product_vectors_df(spark, vectors)
    probes_df = products_df.toDF("probe", "category", "features").where("probe < 200")
    exact_df = find_top_matches(
        probes_df,
        products_df.withColumnRenamed("embedding", "features"),
        vector_cosines,
        5,
    )
    known_df = exact_df.where("rank <= 3").select("probe", "productid")
    expected_df = exact_df.where("rank > 3")
    result_df = VectorIndex.build(products_df, output, regions=6).search(
        probes_df, 2, known=known_df
    )
    assert rows(result_df, "probe", "productid", "grade") == rows(
        expected_df, "probe", "productid", "grade"
    )
