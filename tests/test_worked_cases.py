"""Tests for report jobs against small hand-computed cases covering ties, nulls and inclusive boundaries."""

from __future__ import annotations

import json

import pytest

from storepulse.cli import find_jobs
from tests.support import at, instant, rows, write_source_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *columns, **tables: rows(
        find_jobs()[job](spark, write_source_tables(tmp_path, **tables)), *columns
    )


def make_records(fields: str, *values: tuple) -> list[dict]:
    """Build records from space-separated field names; ``ts`` and ``logged_at`` are given in seconds after the base time."""
    converters = {"ts": at, "logged_at": instant}
    return [
        {
            name: (
                converters[name](value)
                if name in converters and value is not None
                else value
            )
            for name, value in pairs
        }
        for pairs in (zip(fields.split(), row) for row in values)
    ]


def test_price_qualified_requests(run):
    products = make_records(
        "productid price demand_score stock",
        ("A", 80.0, None, None),
        ("B", 120.0, 0.1, -1),
        ("C", 120.01, 0.9, 5),
        ("D", 100.0, 0.9, 0),
        ("E", 80.0, 0.0, 5),
    )
    call_args = [("MEDIUM", " 100 "), ("high", "$95"), (" low", "1"), ("low", "1e17")]
    calls = make_records(
        "call_id tool price_sensitivity avg_order_price",
        *[(n, "qualified_catalog", *args) for n, args in enumerate(call_args)],
    )
    columns = ("call_id", "rank", "productid", "price_gap", "qualified_total")
    assert run(
        "price_qualified_requests",
        *columns,
        product_profile_log=products,
        tool_calls=calls,
    ) == [
        *[(0, rank, productid, 20, 3) for rank, productid in enumerate("BAE", 1)],
        *[(1, rank, productid, 80, 2) for rank, productid in enumerate("AE", 1)],
        *[(3, rank, productid, 1e17, 4) for rank, productid in enumerate("CBAE", 1)],
    ]


def test_user_orders_averages_extreme_prices_without_overflow(run):
    carts = make_records(
        "userid price",
        (1, 3e15),
        (1, -1e15),
        (2, 1e300),
        (2, -1e300),
        (2, 240.0),
        (3, -1e20),
    )
    assert run(
        "user_orders",
        "userid",
        "avg_order_price",
        "price_sensitivity",
        cart_updates=carts,
    ) == [
        (1, 1e15, "low"),
        (2, 80, "medium"),
        (3, -1e20, "high"),
    ]


def test_promotion_history(run):
    changelog = make_records(
        "productid logged_at stock on_sale tombstone",
        ("B", 1, 20, None, False),
        ("A", 300, 21, True, False),
        ("A", 901, 0, None, False),
        ("A", 301, 20, False, False),
        ("B", 700, None, None, True),
    )
    assert run("promotion_history", product_profile_log=changelog) == [
        (instant(300), 1, "B", "homepage_banner"),
        (instant(300), 2, "A", "email"),
        *[
            (instant(tick), rank, productid, "homepage_banner")
            for tick in (600, 1200)
            for rank, productid in enumerate("AB", 1)
        ],
    ]


def test_metric_history(run):
    users = make_records(
        "userid logged_at price_sensitivity avg_order_price",
        (1, 1, None, 50.0),
        (2, 15, "low", 0.0),
        (1, 16, "unknown", 70.0),
    )
    products = make_records(
        "productid logged_at price sale_price on_sale stock_trend",
        ("A", 30, 100.0, 0.0, True, "low"),
        ("B", 30, 4e15, None, True, None),
        ("B", 61, 60.0, 10.0, None, None),
    )
    assert run(
        "metric_history", user_profile_log=users, product_profile_log=products
    ) == [
        (instant(15), 2, 2, 50, 0, 0, 0, 0),
        (instant(30), 2, 1, 0, 2, 1, 2, 2e15),
        (instant(75), 2, 1, 0, 2, 1, 1, 30),
    ]


def test_stock_level_spells(run):
    inventory = make_records(
        "productid stock",
        ("A", 19),
        ("A", -1),
        (None, 99),
        ("A", 20),
        ("A", None),
        ("A", 50),
    )
    assert run("stock_level_spells", inventory=inventory) == [
        ("A", 0, "low", instant(0), instant(3), 2, -1),
        ("A", 3, "medium", instant(3), instant(4), 1, 20),
        ("A", 4, "high", instant(4), None, 2, 50),
    ]


def test_session_funnel(run):
    clicks = make_records(
        "userid session_id event_type productid ts",
        (1, "edge", "add_to_cart", "A", 100),
        (1, "edge", "add_to_cart", "A", 1000),
        (1, "early", "add_to_cart", "A", 99.999),
        (1, "other", "SEARCH", None, 5),
        (1, "other", "search", None, None),
    )
    carts = make_records(
        "userid productid action ts",
        (1, "A", "purchase", 1000),
        (1, "A", "return", 200),
    )
    assert run("session_funnel", clickstream=clicks, cart_updates=carts) == [
        (1, "early", at(99.999), at(99.999), 0, 0, 1, 0, "cart"),
        (1, "edge", at(100), at(1000), 0, 0, 2, 1, "purchase"),
        (1, "other", at(5), at(5), 0, 0, 0, 0, "other"),
    ]


def test_interest_shifts(run):
    clicks = make_records(
        "userid category ts",
        (1, "b", 0),
        (1, "a", 60),
        (2, "b", 0),
        (2, None, 99),
        (2, "a", 7200),
    )
    assert run("interest_shifts", clickstream=clicks) == [("b", "a", 2, 1, 2)]


def test_late_click_audit(run):
    clicks = make_records(
        "userid ts",
        (1, 64.999),
        (1, 0),
        (1, 65),
        (None, 9000),
        (2, 59),
        (2, 60),
        (2, -9000),
    )
    assert run("late_click_audit", clickstream=clicks) == [
        (4, 2, at(59), 6000, 1),
        (6, 2, at(-9000), 9_065_000, 15),
    ]


def test_profile_at_order(run):
    clicks = make_records(
        "userid event_type category ts",
        (1, "search", "z", -0.001),
        (1, "search", "b", 0),
        (1, "product_view", "a", 899),
        (1, "search", "z", 900),
    )
    carts = make_records(
        "userid price ts", (1, 79.99, -60), (1, 80.01, None), (1, None, 959)
    )
    assert run("profile_at_order", clickstream=clicks, cart_updates=carts) == [
        (0, 1, instant(-60), 0, 0, 0, "unknown", 0, "unknown"),
        (2, 1, instant(900), 1, 1, 0, "a", 2, "medium"),
    ]


def test_order_price_check(run):
    inventory = make_records(
        "productid logged_at price sale_price on_sale",
        ("A", 20, 9.0),
        ("A", 10, 50.0, 2.675, True),
    )
    carts = make_records(
        "productid logged_at price",
        ("A", 9, 1.0),
        ("A", 10, 2.684),
        ("A", 30, 2.685),
        ("A", 30, None),
    )
    assert run("order_price_check", inventory=inventory, cart_updates=carts) == [
        (0, "A", 1, None, None, "no_inventory"),
        (1, "A", 2.684, 1, 2.68, "equal"),
        (2, "A", 2.685, 1, 2.68, "over"),
        (3, "A", None, 1, 2.68, "no_price"),
    ]


def test_recommendation_conversion(run):
    # The recommendation text is synthetic test data.
    recs = make_records(
        "userid logged_at recommendation",
        *[(userid, 0, "Product: Shoe (A)") for userid in (1, 2, None)],
    )
    clicks = make_records(
        "userid productid event_type ts",
        (1, "A", "product_view", 0),
        (2, "A", "product_view", 0.001),
    )
    carts = make_records(
        "userid productid action ts",
        (1, "A", "purchase", 86_400),
        (2, "A", "purchase", 86_400.001),
    )
    result = run(
        "recommendation_conversion",
        recommendations=recs,
        clickstream=clicks,
        cart_updates=carts,
    )
    assert result == [("unknown", 2, 1, 1, 0.5)]


def test_segment_supply(run):
    users = make_records(
        "userid price_sensitivity active_interest_category",
        (1, "HIGH", "x"),
        (2, "low", ""),
        (3, None),
    )
    products = make_records(
        "productid category price stock",
        ("B", "x", 90.0, 7),
        ("A", "x", 9.0, -2),
        ("C", "x", 1.0, 0),
        ("D", "x", 91.0),
    )
    assert run(
        "segment_supply", user_profile_log=users, product_profile_log=products
    ) == [
        ("unknown", "low", 1, 0, 0, None, None),
        ("x", "high", 1, 2, 7, 9, "A"),
    ]


def test_profile_coverage(run):
    clicks = make_records("userid productid", (1, ""), (1, None), (None, ""))
    carts = make_records("userid productid", (2, "A"))
    assert run(
        "profile_coverage",
        clickstream=clicks,
        cart_updates=carts,
        inventory=[{"productid": "A"}],
    ) == [
        ("product", False, True, True, False, 1, 0, 1),
        ("product", True, False, False, False, 1, 2, 0),
        ("user", False, True, False, False, 1, 0, 1),
        ("user", True, False, False, False, 1, 2, 0),
    ]


def test_user_profile_upsert(run):
    existing_profiles = make_records(
        "userid total_orders tombstone", (1, 9, False), (2, None, False), (2, 5, True)
    )
    tables = {
        "user_profile_log": existing_profiles,
        "clickstream": make_records("userid ts", (1, 0), (3, 0), (4, 65)),
    }
    result = run("user_profile_upsert", "userid", "total_orders", "outcome", **tables)
    assert result == [(1, 0, "updated"), (2, None, "kept"), (3, 0, "inserted")]


def test_raw_log_to_user_profiles(run):
    click_json = json.dumps({"userid": "7", "event_type": "search", "ts": at(0)})
    # The truncated message is synthetic test data.
    messages = make_records(
        "topic log_partition log_offset msg_value logged_at",
        *[("clickstream", 0, offset, click_json, 0) for offset in (0, 0, 1)],
        ("clickstream", 0, 2, click_json[:-1], 0),
        ("clickstream", 1, 0, json.dumps({"userid": 8, "ts": at(65)}), 0),
        ("cart-updates", 0, 0, '{"userid": 7, "price": 120}', 0),
    )
    result = run(
        "raw_log_to_user_profiles",
        "msg_key",
        "recent_searches",
        "price_sensitivity",
        topic_log=messages,
    )
    assert result == [('{"userid":7}', 2, "low")]


def test_raw_log_to_product_profiles(run):
    # The message with a type mismatch is synthetic test data.
    messages = make_records(
        "topic log_partition log_offset msg_value",
        (
            "inventory",
            1,
            5,
            json.dumps({"productid": "A", "name": 'Écru "2"', "stock": 20}),
        ),
        ("inventory", 0, 5, '{"productid": "A", "stock": 1}'),
        ("inventory", 0, 6, '{"productid": "A", "stock": "many"}'),
        ("cart-updates", 0, 0, '{"productid": "A", "action": "return"}'),
    )
    result = run(
        "raw_log_to_product_profiles",
        "name",
        "price",
        "stock_trend",
        "demand_score",
        topic_log=messages,
    )
    assert result == [('Écru "2"', None, "medium", 0.01)]


def test_product_profile_history(run):
    tables = {
        "inventory": make_records(
            "productid logged_at stock",
            ("A", 10, 5),
            ("A", 40, 7),
            ("A", 20, 5),
            ("A", 30, None),
        ),
        "cart_updates": make_records(
            "productid logged_at", ("A", 1), ("A", 30), ("B", 1)
        ),
        "product_metadata": make_records(
            "productid logged_at avg_rating", ("A", 15, None), ("A", 50, 4.5)
        ),
    }
    columns = ("valid_from", "valid_to", "stock", "total_orders", "avg_rating")
    assert run("product_profile_history", *columns, **tables) == [
        (instant(10), instant(30), 5, 1, 0),
        (instant(30), instant(50), None, 2, 0),
        (instant(50), None, None, 2, 4.5),
    ]


def test_recommendation_backtest(run):
    inventory = make_records(
        "productid logged_at category price stock",
        ("A", 100, "x", 50.0, 5),
        ("B", 100, "x", 90.0, 5),
        ("A", 400, "x", 50.0, 0),
    )
    orders = [("A", 90), ("A", 100), ("B", 200), ("A", 400), ("A", 401)]
    carts = make_records(
        "productid logged_at userid action price ts",
        *[(*order, 1, "purchase", 10.0, 60) for order in orders],
    )
    tables = {
        "clickstream": make_records("userid category ts", (1, "x", 0)),
        "cart_updates": carts,
        "inventory": inventory,
    }
    assert run(
        "recommendation_backtest", "log_offset", "picked_id", "outcome", **tables
    ) == [
        (0, None, "not_eligible"),
        (1, None, "no_product"),
        (2, "A", "allowed"),
        (3, "A", "hit"),
        (4, "B", "excluded"),
    ]
