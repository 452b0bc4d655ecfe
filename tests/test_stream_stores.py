"""Tests that micro-batch cost scales with the changed rows and state tables stay correct across updates."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import Mock, create_autospec

import pytest
from pyspark.sql import functions as F

from storepulse.cli import find_jobs
from storepulse.operators import recommend
from storepulse.sources.sinks import KeyedTable
from storepulse.streaming import stores
from storepulse.streaming.catalog import stream_promotions
from storepulse.streaming.shoppers import stream_recommendation_trigger
from storepulse.workspace import get_shared_folder
from tests.support import (
    add_file,
    assert_matches_sql,
    rows,
    settings,
    write_source_tables,
)

STORE_ROWS = 150_000

# Keep the bytes-read metric accurate: vectored reads are not counted, and each seek counts a full read-ahead buffer.
READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "io.file.buffer.size": "512",
    "fs.file.impl.disable.cache": "true",
}


@pytest.fixture
def bytes_read(spark):
    """Yield a function that returns the cumulative bytes read from Hadoop file systems."""
    get_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics
    with settings(spark, READ_METRICS_CONF):
        yield lambda: sum(fs_stats.getBytesRead() for fs_stats in get_statistics())


def make_store_row(n: int) -> dict:
    """Build a deterministic row that is valid for the user, product and inventory logs."""
    rng = random.Random(n)
    product = {
        "productid": rng.randbytes(16).hex(),
        "category": "x",
        "stock": 30,
        "demand_score": rng.random(),
    }
    return {
        "userid": n,
        "active_interest_category": "x",
        "avg_order_price": rng.random(),
        **product,
    }


@pytest.fixture(scope="module")
def store_rows() -> list[dict]:
    return [make_store_row(n) for n in range(STORE_ROWS)]


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_low_stock_alerts", ["inventory"]),
        ("stream_promotions", ["product_profile_log"]),
        ("stream_metric_samples", ["user_profile_log", "product_profile_log"]),
        ("stream_recommendation_trigger", ["user_profile_log", "product_profile_log"]),
    ],
)
def test_single_row_update_avoids_full_scan_and_cleans_up_scratch_files(
    spark, tmp_path, output, bytes_read, store_rows, name, tables
):
    job = find_jobs()[name]
    source = write_source_tables(tmp_path, **dict.fromkeys(tables, store_rows))
    job(spark, source, output)
    for table in tables:
        add_file(
            source,
            table,
            [make_store_row(7) | {"stock": 1, "price_sensitivity": "low"}],
        )
    scratch_before = set(Path(get_shared_folder(spark)).glob("storepulse-scratch/*/*"))
    bytes_before = bytes_read()
    result_df = job(spark, source, output)
    assert (
        0
        < bytes_read() - bytes_before
        < 0.3 * sum(path.stat().st_size for path in Path(output).rglob("*.parquet"))
    )
    assert (
        set(Path(get_shared_folder(spark)).glob("storepulse-scratch/*/*"))
        == scratch_before
    )
    assert_matches_sql(result_df, source, name)


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, output):
    table = KeyedTable(spark, output, ["id"], compact_after=2)
    table.replace(spark.range(50_000).withColumn("value", F.xxhash64("id")))
    for version in range(1, 6):
        table.upsert(
            spark.range(version, version + 2, 1, 1).withColumn(
                "value", F.lit(version).cast("long")
            ),
            version,
        )
    assert [path.name for path in Path(output).glob("*-full")] == ["v000000000000-full"]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    assert rows(table.matching(spark.range(1, 7))) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
    ]
    assert table.matching(spark.range(1000)).count() == 1000


def test_promotions_stay_correct_when_top_n_reserve_is_exhausted(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(stores, "RESERVE", 2)
    source = write_source_tables(tmp_path)
    for scores in (
        {n: n for n in range(12)},
        {11: 0},
        {10: 6, 2: 6.5},
        {9: 0, 8: 0, 7: 0, 6: 0},
        {0: 20},
    ):
        add_file(
            source,
            "product_profile_log",
            [{"productid": f"P{n}", "demand_score": s} for n, s in scores.items()],
        )
        assert_matches_sql(
            stream_promotions(spark, source, output), source, "stream_promotions"
        )


def test_recommendation_trigger_uses_latest_products_and_vectors(
    spark, tmp_path, output
):
    def recommend_for_new_user(userid: int) -> tuple:
        profile = {
            "userid": userid,
            "price_sensitivity": "low",
            "active_interest_category": "x",
        }
        add_file(source, "user_profile_log", [profile])
        return rows(
            stream_recommendation_trigger(spark, source, output),
            "userid",
            "productid",
            "basis",
        )[-1][1:]

    products = [
        {"productid": productid, "category": "x", "embedding": [1.0]}
        for productid in "ABC"
    ]
    query = {"query": "budget comfortable classic x shoe", "embedding": [1.0]}
    source = write_source_tables(
        tmp_path, product_profile_log=products, query_vectors=[query]
    )
    assert recommend_for_new_user(1) == ("A", "fallback")
    add_file(source, "product_profile_log", [products[0] | {"stock": 0}])
    assert recommend_for_new_user(2) == ("B", "fallback")
    add_file(source, "product_vectors", products[2:])
    assert recommend_for_new_user(3) == ("C", "match")


def test_trigger_materializes_batch_and_segments_and_handles_nulls_and_duplicates(
    spark, tmp_path, monkeypatch
):
    original_update = stores.SnapshotStore.update
    was_cached = []

    def spy_update(store, batch_df, batch_id):
        cached_data = (
            spark._jsparkSession.sharedState()
            .cacheManager()
            .lookupCachedData(batch_df._jdf)
            .get()
        )
        was_cached.append(
            cached_data.cachedRepresentation()
            .cacheBuilder()
            .isCachedColumnBuffersLoaded()
        )
        return original_update(store, batch_df, batch_id)

    monkeypatch.setattr(stores.SnapshotStore, "update", spy_update)
    monkeypatch.setattr(
        KeyedTable,
        "matching",
        create_autospec(KeyedTable.matching, side_effect=KeyedTable.matching),
    )
    monkeypatch.setattr(recommend, "pick", Mock(wraps=recommend.pick))
    fields = ("userid", "price_sensitivity", "active_interest_category")
    users = [
        (1, "low", "x"),
        (1, "low", "x"),
        (2, "high", "x"),
        (3, "low", None),
        (4, None, "x"),
        (None, "low", "x"),
    ]
    prices = {"A": 50.0, "B": 200.0, None: 200.0}
    source = write_source_tables(
        tmp_path,
        user_profile_log=[dict(zip(fields, user)) for user in users],
        product_profile_log=[
            {"productid": pid, "category": "x", "price": price}
            for pid, price in prices.items()
        ],
        product_vectors=[{"productid": "B", "category": "x", "embedding": [1.0]}] * 2,
        query_vectors=[
            {"query": "budget comfortable classic x shoe", "embedding": [1.0]}
        ],
    )
    assert rows(stream_recommendation_trigger(spark, source)) == [
        (1, 0, "low", "B", "match"),
        (2, 2, "high", "A", "fallback"),
        (3, 3, "low", None, None),
        (None, 5, "low", None, None),
    ]
    assert was_cached == [True, True]
    users_df, _, similar_df = recommend.pick.call_args.args
    for reused_df in (
        similar_df,
        *[call.args[1] for call in KeyedTable.matching.call_args_list],
    ):
        assert not set(reused_df.inputFiles()) & set(users_df.inputFiles())
