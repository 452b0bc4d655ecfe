"""Tests for streaming jobs across micro-batches, restarts, replays, late data and idle input."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import create_autospec

import pytest
from pyspark.errors import StreamingQueryException

from storepulse.cli import find_jobs
from storepulse.plans.profiles import current_users, live_user_profile, user_orders
from storepulse.plans.recommendations import recommendation_guardrail_audit
from storepulse.plans.search import index_search
from storepulse.sources import recommendation_log
from storepulse.sources.recommendation_log import RecommendationLog
from storepulse.sources.sinks import AppendTable
from storepulse.sql_checks import load_sql
from storepulse.storefront import Storefront
from storepulse.streaming.catalog import stream_index_refresh, stream_promotions
from storepulse.streaming.ingest import stream_click_dedup, topic_ingest
from storepulse.streaming.live import stream_live_store
from storepulse.streaming.metrics import stream_metric_samples
from storepulse.streaming.profiles import (
    stream_product_profile,
    stream_user_intent,
    stream_user_profile,
)
from storepulse.streaming.runner import Pace, StreamJob
from storepulse.streaming.shoppers import (
    stream_cart_conversion,
    stream_recommendation_trigger,
)
from storepulse.streaming.stores import SnapshotStore
from tests.support import (
    add_file,
    assert_matches_sql,
    at,
    instant,
    rows,
    run_sql,
    write_source_tables,
)

RESUMABLE_JOBS = [
    "stream_cart_conversion",
    "stream_click_dedup",
    "stream_index_refresh",
    "stream_low_stock_alerts",
    "stream_metric_samples",
    "stream_order_totals",
    "stream_product_profile",
    "stream_promotions",
    "stream_user_intent",
    "stream_user_profile",
    "topic_ingest",
]
WATERMARKED_JOBS = {
    "stream_cart_conversion",
    "stream_user_intent",
    "stream_user_profile",
}


@contextmanager
def dying_after_a_write(monkeypatch):
    """Fail the job's first micro-batch after its output is written but before Spark commits it to the checkpoint."""
    original_run = StreamJob.run

    def fail_after_write(job, name, stream, mode, write, **options):
        original_run(
            job,
            name,
            stream,
            mode,
            lambda batch_df, batch_id: write(batch_df, batch_id) / 0,
            **options,
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(StreamJob, "run", fail_after_write)
        yield


@contextmanager
def following(spark, job, source, output):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job,
            spark,
            source,
            output,
            Pace(follow=True, interval_seconds=0.2, run_seconds=120),
        )
        try:
            yield
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()


def wait_until(condition) -> None:
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)


def test_late_click_counts_only_in_open_windows(spark, tmp_path, output):
    source = write_source_tables(
        tmp_path,
        clickstream=[{"userid": 1, "ts": at(10)}, {"userid": 9, "ts": at(305)}],
    )
    assert stream_user_intent(spark, source, output).count() == 5
    add_file(
        source,
        "clickstream",
        [{"userid": 2, "ts": at(15)}, {"userid": 9, "ts": at(7200)}],
    )
    windows = rows(
        stream_user_intent(spark, source, output).where("userid < 9"),
        "userid",
        "window_end",
    )
    assert windows == [(1, instant(60 * m)) for m in range(1, 16)] + [
        (2, instant(60 * m)) for m in range(6, 16)
    ]


def test_late_click_does_not_reopen_window_across_consecutive_batches(
    spark, tmp_path, output
):
    source = write_source_tables(tmp_path)
    stream_user_intent(spark, source, output)
    for seconds in (10, 400, 20, 402):
        add_file(
            source,
            "clickstream",
            [{"userid": 1, "event_type": "search", "ts": at(seconds)}],
        )
        time.sleep(0.02)
    windows = rows(
        stream_user_intent(spark, source, output, Pace(files_per_batch=1)),
        "window_end",
        "recent_searches",
    )
    assert windows == [(instant(60 * minute), 1) for minute in range(1, 7)]


def test_nanosecond_timestamp_closes_all_windows_and_matches_batch_job(
    spark, tmp_path, output
):
    clicks = [
        {"userid": 1, "ts": at(0)},
        {"userid": 2, "ts": at(60)},
        {"userid": 3, "ts": at(0) * 10**6},
    ]
    source = write_source_tables(tmp_path, clickstream=clicks)
    expected = rows(live_user_profile(spark, source).drop("updated_at"))
    for _ in range(2):
        assert stream_user_intent(spark, source, output).count() == 30
        assert (
            rows(stream_user_profile(spark, source, output).drop("updated_at"))
            == expected
        )


def test_cart_conversion_joins_on_raw_timestamps_without_expiring_existing_rows(
    spark, tmp_path
):
    base_event = {
        "userid": 1,
        "productid": "A",
        "event_type": "add_to_cart",
        "action": "purchase",
    }
    micros = at(0) * 1000
    source = write_source_tables(tmp_path, clickstream=[{**base_event, "ts": micros}])
    add_file(
        source,
        "cart_updates",
        [{**base_event, "ts": micros + delay} for delay in (-4000, 7, 1_495_000)],
    )
    for seconds in (0, 3600, -30 * 86_400):
        for table in ("clickstream", "cart_updates"):
            add_file(source, table, [{**base_event, "ts": at(seconds)}])
    for watermark_delay in (None, "1 second"):
        conversions_df = stream_cart_conversion(
            spark, source, None, Pace(files_per_batch=1), watermark_delay
        )
        assert rows(conversions_df, "click_offset", "delay_ms") == [
            (0, 7),
            (1, 0),
            (2, 0),
            (3, 0),
        ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_click_dedup", "clickstream"),
        ("stream_low_stock_alerts", "inventory"),
        ("stream_recommendation_trigger", "user_profile_log"),
    ],
)
def test_records_are_ordered_by_offset_regardless_of_file_order(
    spark, tmp_path, name, table
):
    source = write_source_tables(tmp_path)
    for offset, sensitivity in ((1, "low"), (0, "high")):
        for path in Path(source, f"{table}.parquet").iterdir():
            os.utime(path, (0, path.stat().st_mtime - 60))
        row = {
            "event_id": "e",
            "productid": "A",
            "stock": 1,
            "userid": 1,
            "price_sensitivity": sensitivity,
        }
        add_file(source, table, [{"log_offset": offset, **row}])
    assert_matches_sql(
        find_jobs()[name](spark, source, None, Pace(files_per_batch=1)), source, name
    )


def test_same_offset_in_different_partitions_is_not_deduplicated(
    spark, tmp_path, output
):
    messages = [
        {"topic": "clickstream", "log_partition": n, "log_offset": 0, "msg_value": "{}"}
        for n in range(3)
    ]
    topic_ingest(spark, write_source_tables(tmp_path, topic_log=messages), output)
    assert rows(stream_click_dedup(spark, output), "log_offset") == [(0,), (1,), (2,)]


def test_batch_with_empty_output_writes_no_files(spark, tmp_path, output):
    source = write_source_tables(tmp_path)
    for event_id in ("a", "a", "b"):
        add_file(source, "clickstream", [{"event_id": event_id}])
        stream_click_dedup(spark, source, output)
    partition_dirs = {
        path.parent.name for path in Path(output, "unique_clicks").rglob("*.parquet")
    }
    assert partition_dirs == {"part=batch-000000000000", "part=batch-000000000002"}


def test_changelog_offsets_are_unique_and_increase_across_batches(
    spark, tmp_path, output
):
    source = write_source_tables(tmp_path)
    for stock in (1, 2):
        add_file(
            source,
            "inventory",
            [{"productid": f"P{n}", "stock": stock} for n in range(20)],
        )
        stream_product_profile(spark, source, output)
    stock_by_offset = dict(
        rows(
            spark.read.parquet(f"{output}/product_profile_log.parquet"),
            "log_offset",
            "stock",
        )
    )
    assert list(stock_by_offset.values()) == [1] * 20 + [2] * 20


def test_recommendation_trigger_new_only_skips_existing_updates(
    spark, tmp_path, output
):
    updates = [{"userid": userid, "price_sensitivity": "low"} for userid in (1, 2)]
    source = write_source_tables(tmp_path, user_profile_log=updates)
    assert stream_recommendation_trigger(spark, source, output, new_only=True).isEmpty()
    add_file(source, "user_profile_log", updates[1:])
    assert rows(
        stream_recommendation_trigger(spark, source, output), "userid", "trigger_offset"
    ) == [(2, 2)]


def test_live_store_publishes_new_updates_exactly_once_after_crash_and_while_running(
    spark, tmp_path, output, monkeypatch
):
    source = write_source_tables(
        tmp_path,
        user_profile_log=[
            {"userid": n, "price_sensitivity": "low", "active_interest_category": "x"}
            for n in (1, 2)
        ],
        product_profile_log=[{"productid": "OLD", "category": "x"}],
        clickstream=[
            {"userid": n, "category": "x", "ts": at(seconds)}
            for n, seconds in ((2, 0), (3, 0), (4, 90))
        ],
        cart_updates=[{"userid": 2, "price": 10.0}],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(recommendation_log, "encode_events", lambda events: 1 / 0)
        stream_live_store(spark, source, output)
    assert rows(
        stream_live_store(spark, source, output),
        "userid",
        "outcome",
        "productid",
        "events",
    ) == [
        (1, "history_only", None, 0),
        (2, "published", "OLD", 1),
        (3, "waiting", None, 0),
    ]

    def read_published_user_ids():
        return rows(RecommendationLog(spark, output).read(), "userid")

    with following(spark, stream_live_store, source, output):
        wait_until(lambda: len(spark.streams.active) == 5)
        add_file(source, "cart_updates", [{"userid": n, "price": 10.0} for n in (2, 3)])
        wait_until(lambda: (3,) in read_published_user_ids())
    assert read_published_user_ids() == [(0,), (2,), (3,)]


def test_live_store_compacts_existing_product_log_once(
    spark, tmp_path, output, monkeypatch
):
    history = [("A", 9.0), ("B", 5.0), ("B", 5.0), (None, 7.0), ("C", None)]
    source = write_source_tables(
        tmp_path,
        product_profile_log=[
            {"productid": productid, "demand_score": demand, "stock": 30}
            for productid, demand in history
        ],
        inventory=[{"productid": "A", "stock": 30}],
    )
    add_file(source, "product_profile_log", [{"productid": "B", "tombstone": True}])
    monkeypatch.setattr(
        SnapshotStore,
        "update",
        create_autospec(SnapshotStore.update, side_effect=SnapshotStore.update),
    )
    promotions_table = AppendTable(spark, f"{output}/live_promotions")

    def run_and_read_latest_promotions():
        stream_live_store(spark, source, output)
        return rows(
            promotions_table.read(promotions_table.parts()[-1:]), "rank", "productid"
        )

    assert run_and_read_latest_promotions() == [(1, None), (2, "B"), (3, "A")]
    assert [call.args[0].key for call in SnapshotStore.update.call_args_list].count(
        "productid"
    ) == 1
    add_file(source, "inventory", [{"productid": "C", "stock": 1}])
    assert run_and_read_latest_promotions() == [(1, "C"), (2, None), (3, "B")]


def test_search_reads_index_maintained_by_stream(spark, tmp_path, output):
    calls = [{"call_id": 1, "tool": "search", "query": "shoe"}]
    source = write_source_tables(
        tmp_path, product_metadata=[{"productid": "A", "name": "Old"}], tool_calls=calls
    )
    storefront = Storefront(spark, source, output)
    assert rows(storefront.search("shoe"), "name") == [("Old",)]
    add_file(source, "product_metadata", [{"productid": "A", "name": "New"}])
    assert rows(index_search(spark, source, output), "name") == [("Old",)]
    stream_index_refresh(spark, source, output)
    assert (
        rows(storefront.search("shoe"), "name")
        == rows(index_search(spark, source, output), "name")
        == [("New",)]
    )


def test_existing_pre_epoch_rows_are_not_dropped_as_late(spark, tmp_path):
    base_event = {
        "userid": 1,
        "productid": "A",
        "event_type": "add_to_cart",
        "action": "purchase",
    }
    events = [{**base_event, "ts": ts} for ts in (-7_200_000, -1, 0, at(0))]
    source = write_source_tables(tmp_path, clickstream=events, cart_updates=events)
    assert_matches_sql(stream_user_intent(spark, source), source, "stream_user_intent")
    assert_matches_sql(
        stream_cart_conversion(spark, source), source, "stream_cart_conversion"
    )


def test_buffered_purchases_join_clicks_arriving_after_restart(spark, tmp_path, output):
    base_event = {
        "userid": 1,
        "productid": "A",
        "event_type": "add_to_cart",
        "action": "purchase",
    }
    source = write_source_tables(
        tmp_path,
        cart_updates=[
            {**base_event, "ts": at(seconds)} for seconds in (900, 900.001, 9e6)
        ],
    )
    assert stream_cart_conversion(spark, source, output).isEmpty()
    add_file(source, "clickstream", [{**base_event, "ts": at(0)}])
    assert rows(
        stream_cart_conversion(spark, source, output), "cart_offset", "delay_ms"
    ) == [(0, 900_000)]


def test_running_job_updates_profile_on_cart_event_without_new_clicks(
    spark, tmp_path, output
):
    source = write_source_tables(
        tmp_path, clickstream=[{"userid": 1, "ts": at(10)}, {"userid": 9, "ts": at(70)}]
    )
    changelog = AppendTable(spark, f"{output}/user_profile_log.parquet")

    def read_profiles():
        return (
            rows(current_users(spark, output), "userid", "price_sensitivity")
            if changelog.parts()
            else []
        )

    with following(spark, stream_user_profile, source, output):
        wait_until(lambda: read_profiles() == [(1, "unknown")])
        add_file(
            source,
            "cart_updates",
            [{"userid": 1, "price": 50.0}, {"userid": 2, "price": 50.0}],
        )
        wait_until(lambda: read_profiles() == [(1, "high")])
    assert not spark.streams.active


def test_metric_sampling_continues_while_inputs_are_idle(spark, empty_store, output):
    samples_table = AppendTable(spark, f"{output}/metric_samples")
    with following(spark, stream_metric_samples, empty_store, output):
        wait_until(lambda: len(samples_table.parts()) >= 3)
    assert {
        count for _, count in rows(samples_table.read().groupBy("sampled_at").count())
    } == {7}


def test_recommendation_is_published_once_per_user_after_publish_failure(
    spark, tmp_path, output, monkeypatch
):
    def make_update(userid, sensitivity, category="x"):
        return {
            "userid": userid,
            "price_sensitivity": sensitivity,
            "active_interest_category": category,
        }

    updates = [
        make_update(1, "unknown"),
        make_update(1, "high"),
        make_update(1, "low"),
        make_update(2, "unknown"),
        make_update(3, "low", "y"),
    ]
    source = write_source_tables(
        tmp_path,
        user_profile_log=updates,
        product_profile_log=[{"productid": "A", "category": "x"}],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(recommendation_log, "encode_events", lambda events: 1 / 0)
        stream_recommendation_trigger(spark, source, output)
    add_file(
        source, "user_profile_log", [make_update(1, "high"), make_update(2, "low")]
    )

    result_df = stream_recommendation_trigger(spark, source, output)
    assert rows(result_df) == [
        (1, 1, "high", "A", "fallback"),
        (2, 6, "low", "A", "fallback"),
        (3, 4, "low", None, None),
    ]
    assert rows(RecommendationLog(spark, output).read(), "userid") == [(1,), (2,)]


def test_replayed_batch_publishes_report_exactly_once(
    spark, messy_store, output, monkeypatch
):
    with dying_after_a_write(monkeypatch):
        stream_promotions(spark, messy_store, output)
    stream_promotions(spark, messy_store, output)
    columns = ("userid", "agent_type", "recommendation")
    expected = run_sql(messy_store, load_sql("merchandising_report"))
    assert rows(RecommendationLog(spark, output).read(), *columns) == rows(
        expected, *columns
    )


def test_index_refresh_reembeds_only_changed_documents(spark, tmp_path, output):
    source = write_source_tables(
        tmp_path, product_metadata=[{"productid": "A"}, {"productid": "B"}]
    )
    before = dict(
        rows(stream_index_refresh(spark, source, output), "productid", "embedding")
    )
    add_file(
        source,
        "inventory",
        [{"productid": "A", "stock": 3}, {"productid": "B", "category": "dance"}],
    )
    after = dict(
        rows(stream_index_refresh(spark, source, output), "productid", "embedding")
    )
    assert after["A"] == before["A"] and after["B"] != before["B"]
    latest_version_dir = max(Path(output, "product_index").glob("v*"))
    assert rows(spark.read.parquet(str(latest_version_dir)), "productid") == [("B",)]


def test_ingest_new_only_skips_existing_messages_and_feeds_downstream_jobs(
    spark, tmp_path, output
):
    def make_cart_msg(value, partition=0):
        return {"topic": "cart-updates", "log_partition": partition, "msg_value": value}

    source = write_source_tables(tmp_path, topic_log=[make_cart_msg('{"userid": 1}')])
    topic_ingest(spark, source, output, new_only=True)
    # The malformed message is synthetic test data.
    add_file(
        source,
        "topic_log",
        [
            make_cart_msg('{"userid": 2}'),
            make_cart_msg('{"userid": 3}', 1),
            make_cart_msg("{oops"),
            make_cart_msg(""),
        ],
    )
    assert ("cart-updates", 4, 1, 2, 1) in rows(
        topic_ingest(spark, source, output, new_only=True)
    )
    assert rows(user_orders(spark, output), "userid") == [(2,), (3,)]
    assert rows(
        spark.read.parquet(f"{output}/ingest_quarantine"), "log_offset", "msg_value"
    ) == [(3, "{oops")]


def test_end_to_end_from_raw_messages_to_audited_recommendations_and_metrics(
    spark, tmp_path, output
):
    payloads = [
        ("clickstream", {"userid": 1, "category": "hiking", "ts": at(0)}),
        ("clickstream", {"userid": 2, "ts": at(90)}),
        ("cart-updates", {"userid": 1, "productid": "A", "price": 60.0}),
        (
            "inventory",
            {"productid": "A", "category": "hiking", "price": 150.0, "stock": 5},
        ),
        (
            "inventory",
            {"productid": "B", "category": "hiking", "price": 70.0, "stock": 90},
        ),
    ]
    source = write_source_tables(
        tmp_path,
        topic_log=[
            {"topic": topic, "msg_value": json.dumps(p)} for topic, p in payloads
        ],
    )
    topic_ingest(spark, source, output)
    for table in ("product_vectors", "query_vectors"):
        add_file(output, table, [])
    for job in (
        stream_user_profile,
        stream_product_profile,
        stream_recommendation_trigger,
        stream_promotions,
    ):
        job(spark, output, output)

    assert rows(
        recommendation_guardrail_audit(spark, output), "userid", "productid", "verdict"
    ) == [(1, "B", "ok")]
    assert {
        ("live_products_total", "", 2),
        ("users_by_price_sensitivity", "high", 1),
        ("recommendations_total", "merchandising", 1),
        ("recommendations_total", "personalization", 1),
    } <= set(
        rows(stream_metric_samples(spark, output, output), "metric", "label", "value")
    )
