"""Example-based tests for intent windows, order statistics and the profile tables."""

from __future__ import annotations

import re

from storepulse.operators import intent, profiles
from storepulse.plans import profiles as jobs
from storepulse.sources.sinks import KeyedTable
from tests.support import (
    add_file,
    at,
    get_final_plan,
    make_df,
    instant,
    rows,
    write_source_tables,
)


def click(userid, seconds, event_type="product_view", category="running"):
    return {
        "userid": userid,
        "ts": at(seconds),
        "event_type": event_type,
        "category": category,
    }


def test_click_counts_in_fifteen_windows_and_ties_break_by_lowest_category(spark):
    clicks = [
        click(1, 10, "search"),
        click(1, 50, category="lifestyle"),
        click(1, 60, "add_to_cart"),
    ]
    assert rows(
        intent.user_intent(
            make_df(spark, "clickstream", [*clicks, click(2, 30, "search", None)])
        )
    ) == [
        (1, instant(60), 1, 1, 0, "lifestyle", 1),
        *[(1, instant(60 * minute), 1, 1, 1, "running", 2) for minute in range(2, 16)],
        (1, instant(60 * 16), 0, 0, 1, "running", 1),
        *[(2, instant(60 * minute), 0, 1, 0, "unknown", 0) for minute in range(1, 16)],
    ]


def test_window_closes_exactly_five_seconds_after_its_end(spark):
    def get_closed_windows(max_event_seconds):
        clicks_df = make_df(
            spark,
            "clickstream",
            [click(1, 10), click(2, max_event_seconds), click(None, 9999)],
        )
        return rows(intent.latest_intent(clicks_df), "userid", "window_end")

    assert get_closed_windows(64.999) == []
    assert get_closed_windows(65) == [(1, instant(60))]


def test_price_sensitivity_uses_exact_mean_of_all_cart_rows(spark):
    prices = {
        1: [79.99],
        2: [79.99, 80.01, 80.1, 79.9, 80.0],
        3: [120.0],
        4: [None],
        6: [10.0],
    }
    carts = [
        {"userid": user, "price": price, "action": "return"}
        for user in prices
        for price in prices[user]
    ]
    clicks = [click(user, 0) for user in range(1, 6)] + [click(9, 600)]
    result_df = profiles.live_user_profile(
        make_df(spark, "clickstream", clicks), make_df(spark, "cart_updates", carts)
    )
    assert rows(
        result_df, "userid", "total_orders", "avg_order_price", "price_sensitivity"
    ) == [
        (1, 1, 79.99, "high"),
        (2, 5, 80.0, "medium"),
        (3, 1, 120.0, "low"),
        (4, 1, 0.0, "low"),
        (5, 0, 0.0, "unknown"),
    ]


def test_handles_extreme_timestamps_and_prices(spark):
    clicks_df = make_df(
        spark,
        "clickstream",
        [click(1, 0), {"userid": 2, "ts": 2**63 - 1}, {"userid": 3, "ts": -(2**63)}],
    )
    carts_df = make_df(spark, "cart_updates", [{"userid": 1, "price": 1e308}])
    result_df = profiles.live_user_profile(clicks_df, carts_df)
    assert rows(result_df, "userid", "price_sensitivity") == [
        (1, "low"),
        (3, "unknown"),
    ]
    assert rows(intent.find_late_clicks(clicks_df), "userid", "windows_missed") == [
        (3, 15)
    ]


def test_rerun_keeps_only_latest_row_per_product(spark, tmp_path, output):
    source = write_source_tables(tmp_path, inventory=[{"productid": "A", "stock": 5}])
    jobs.live_product_profile(spark, source, output)
    add_file(source, "inventory", [{"productid": "A", "stock": 70}])
    jobs.live_product_profile(spark, source, output)
    profiles_df = KeyedTable(spark, f"{output}/product_profiles").read()
    [(productid, stock, updated_at)] = rows(
        profiles_df, "productid", "stock", "updated_at"
    )
    assert (productid, stock) == ("A", 70)
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}", updated_at)


def test_upsert_replaces_whole_profiles_and_is_idempotent(spark, tmp_path, output):
    existing = [
        {"productid": productid, "brand": "old", "updated_at": "earlier"}
        for productid in "AB"
    ]
    source = write_source_tables(
        tmp_path,
        product_profile_log=existing,
        inventory=[{"productid": "B"}, {"productid": "C"}],
    )
    initial_df = jobs.product_profile_upsert(spark, source, output)
    expected = [("A", "old", "kept"), ("B", None, "updated"), ("C", None, "inserted")]
    assert rows(initial_df, "productid", "brand", "outcome") == expected
    assert rows(initial_df.where("updated_at = 'earlier'"), "productid") == [("A",)]
    assert rows(jobs.product_profile_upsert(spark, source, output)) == rows(initial_df)

    add_file(source, "inventory", [{"productid": "C", "brand": "new"}])
    updated_df = jobs.product_profile_upsert(spark, source, output)
    assert rows(updated_df, "productid", "brand", "outcome")[2] == (
        "C",
        "new",
        "updated",
    )


def test_snapshot_scan_prunes_unused_columns(spark, messy_store):
    plan = get_final_plan(jobs.current_products(spark, messy_store).select("stock"))
    assert (
        "ReadSchema: struct<log_offset:bigint,productid:string,stock:int,tombstone:boolean>"
        in plan
    )
    assert "tombstone" in plan.split("PushedFilters: [")[1].split("]")[0]
