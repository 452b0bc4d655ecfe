"""Tests for the CLI, the Storefront request API and the metrics tables."""

from __future__ import annotations

import json

from storepulse.cli import build_parser, main
from storepulse.plans import metrics
from storepulse.sources.recommendation_log import RecommendationLog
from storepulse.sources.sinks import KeyedTable
from storepulse.storefront import Storefront
from tests.support import add_file, assert_matches_sql, rows, write_source_tables


def run(job: str, source, output: str, *options: str) -> int:
    return main([job, "--input", str(source), "--output", output, *options])


def test_help_lists_jobs():
    assert "stream_user_profile" in build_parser().format_help()


def test_report_is_written_to_table_named_after_job(spark, messy_store, output):
    assert run("user_orders", messy_store, output) == 0
    assert_matches_sql(
        KeyedTable(spark, f"{output}/user_orders").read(), messy_store, "user_orders"
    )


def test_streaming_job_respects_files_per_batch_option(spark, tmp_path, output):
    for _ in range(2):
        add_file(tmp_path, "cart_updates", [{"userid": 1}])
    assert run("stream_order_totals", tmp_path, output, "--files-per-batch", "1") == 0
    totals = KeyedTable(spark, f"{output}/order_totals", ["entity", "entity_id"])
    assert rows(totals.read(before=1), "total_orders") == [(1,)]
    assert rows(totals.read(), "total_orders") == [(2,)]


def test_health_check_exits_nonzero_unless_all_checks_pass(
    spark, sample_data, empty_store, output
):
    assert run("data_health_check", sample_data / "sf0.001", output) == 0
    assert run("data_health_check", empty_store, output) == 1


def test_metrics_export_appends_samples_and_dashboard_shows_latest(
    spark, tmp_path, output
):
    source = write_source_tables(
        tmp_path,
        product_profile_log=[{"productid": "A", "name": "One", "price": 84.995}],
    )
    details = dict(
        rows(
            metrics.metrics_export(spark, source, output).where("label = 'A'"),
            "metric",
            "details",
        )
    )
    assert json.loads(details["product_stock"]) == {"name": "One", "category": ""}
    assert (
        json.loads(details["product_profile_info"])
        == metrics.product_context_table(spark, source).first().asDict()
    )

    add_file(source, "product_profile_log", [{"productid": "B"}])
    metrics.metrics_export(spark, source, output)
    assert (
        spark.read.parquet(f"{output}/metrics")
        .select("part", "sampled_at")
        .distinct()
        .count()
        == 2
    )
    assert ("products", 1, "", 2.0) in rows(
        metrics.dashboard_panels(spark, source, output)
    )


def test_storefront_requests(spark, tmp_path, output):
    products = [
        {
            "productid": "A",
            "name": "road",
            "category": "run",
            "price": 110.0,
            "sale_price": 90.0,
            "on_sale": True,
        },
        {
            "productid": "B",
            "name": "trail",
            "category": "run",
            "price": 120.0,
            "demand_score": 1.5,
        },
        {
            "productid": "C",
            "name": "track",
            "category": "run",
            "price": 100.0,
            "stock": 0,
        },
        {"productid": "D", "name": "clog", "category": "home", "price": 105.0},
    ]
    users = [{"userid": 1, "total_orders": 2}, {"userid": 1, "tombstone": True}]
    tables = dict.fromkeys(
        ("product_profile_log", "product_metadata", "inventory"), products
    )
    store = Storefront(
        spark, write_source_tables(tmp_path, user_profile_log=users, **tables), output
    )

    def join_ids(df):
        return "".join(row.productid for row in df.collect())

    assert (
        rows(store.user_profile(1), "total_orders")
        == rows(store.active_users(), "total_orders")
        == [(2,)]
    )
    assert (
        join_ids(store.product_profile("B")),
        join_ids(store.product_profile("b")),
    ) == ("B", "")
    assert join_ids(store.catalog()) == "DABC"
    assert join_ids(store.qualified_catalog("Medium", 105)) == "DBA"
    assert join_ids(store.qualified_catalog("high", 70, "run")) == "A"
    assert join_ids(store.search("trail", "run")) == "BAC"
    store.publish(1, "try B")
    published = RecommendationLog(spark, output).read()
    assert rows(published, "msg_key", "agent_type", "run_id") == [
        ("1", "mcp-client", None)
    ]
