"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from storepulse.operators.sketches import estimate_category_audience
from storepulse.plans import behaviour as jobs
from storepulse.sources.tables import read_table
from storepulse.sql_checks import load_sql
from tests.support import at, rows, run_sql, write_source_tables


@pytest.fixture(scope="module")
def crowded_store(tmp_path_factory) -> str:
    """Write enough distinct users, terms and prices in one group to force every sketch to approximate."""
    clicks = [
        {
            "userid": n,
            "ts": at(n % 200),
            "category": "x",
            "event_type": "search",
            "query": str(n if n % 9 else n % 450),
        }
        for n in range(400_000)
    ]
    carts = [{"price": n * 7919 % 50_000 / 100} for n in range(50_000)]
    return write_source_tables(
        tmp_path_factory.mktemp("crowded"), clickstream=clicks, cart_updates=carts
    )


@pytest.fixture(params=["sample", "messy_store", "crowded_store", "empty_store"])
def source(request, sample_data) -> str:
    return (
        str(sample_data / "sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_audience_estimate_is_within_error_bound(spark, source):
    statement = f"""SELECT window_end, category, count(*) AS events, count(DISTINCT userid) AS users
                    FROM ({load_sql("windowed_clicks")}) WHERE category IS NOT NULL GROUP BY ALL"""
    exact = rows(run_sql(source, statement))
    estimated = rows(jobs.approx_category_audience(spark, source))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimated_users), (*_, exact_users) in zip(estimated, exact):
        assert estimated_users >= 1 and abs(estimated_users - exact_users) <= max(
            2, 0.05 * exact_users
        )


def test_audience_estimate_ignores_duplicate_clicks_and_row_order(spark, crowded_store):
    clicks_df = read_table(spark, crowded_store, "clickstream").where("userid < 5000")
    duplicated_df = clicks_df.union(clicks_df.where("userid % 7 = 0")).repartition(5)
    assert rows(estimate_category_audience(duplicated_df).drop("events")) == rows(
        estimate_category_audience(clicks_df).drop("events")
    )


def test_price_quantiles_are_within_rank_error_bound(spark, source):
    statement = f"""SELECT ifnull(category, 'unknown') AS category, list(cart_updates.price) AS prices
                    FROM cart_updates LEFT JOIN ({load_sql("latest_inventory")}) USING (productid)
                    WHERE cart_updates.price IS NOT NULL GROUP BY ALL"""
    prices = {
        category: np.array(order_prices)
        for category, order_prices in rows(run_sql(source, statement))
    }
    result = rows(jobs.approx_order_price_quantiles(spark, source))
    assert [row[:3] for row in result] == [
        (c, p, len(prices[c])) for c in prices for p in (10, 25, 50, 75, 90, 99)
    ]
    for category, percentile, _, price in result:
        assert price in prices[category]
        assert 100 * np.mean(prices[category] < price) <= percentile + 1
        assert 100 * np.mean(prices[category] <= price) >= percentile - 1


def test_frequent_searches_include_heavy_hitters_within_error_bound(spark, source):
    queries = run_sql(
        source,
        "SELECT query FROM clickstream WHERE event_type = 'search' AND query IS NOT NULL",
    )
    lowercase_queries = [
        query.encode().lower().decode() for query in queries["query"].to_pylist()
    ]
    term_counts = Counter(
        re.sub("[ \t\r\n]+", " ", query).strip(" ") for query in lowercase_queries
    )
    del term_counts[""]
    total = term_counts.total()
    result = rows(jobs.approx_frequent_searches(spark, source))
    assert {term for term, count in term_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in result
    }
    for term, estimate, reported_total in result:
        assert reported_total == total
        assert term_counts[term] >= 0.001 * total >= abs(estimate - term_counts[term])
