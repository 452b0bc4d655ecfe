"""Test that the backtest sorts only the rows and columns that can affect a recommendation."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from storepulse.operators import backtest
from storepulse.plans.recommendations import recommendation_backtest
from tests.support import at, instant, rows, write_source_tables


@pytest.fixture(scope="module")
def replay(spark, tmp_path_factory) -> Mock:
    """Return a mock with the backtest ``result`` for edge-case data and spies on the two steps that sort timelines."""

    def make_purchase(
        userid: int | None, productid: str | None, seconds: int, **overrides
    ) -> dict:
        order = {
            "userid": userid,
            "productid": productid,
            "action": "purchase",
            "price": 10.0,
        }
        return {**order, "logged_at": instant(seconds), "ts": at(seconds), **overrides}

    offer = {"category": "x", "price": 50.0, "stock": 5}
    sold_out = {**offer, "productid": "B", "stock": 0, "logged_at": instant(300)}
    duplicate_purchase = make_purchase(1, "A", 500, log_offset=20)
    source_dir = write_source_tables(
        tmp_path_factory.mktemp("backtest"),
        clickstream=[
            {"userid": 1, "category": "x", "ts": at(0)},
            {"userid": 2, "ts": at(0)},
            {"ts": at(0)},
        ],
        inventory=[{**offer, "productid": productid} for productid in ("A", "B", None)]
        + [sold_out],
        cart_updates=[
            make_purchase(1, "A", 100),
            make_purchase(1, "B", 200),
            make_purchase(1, "A", 210),
            make_purchase(1, None, 400),
            make_purchase(2, "A", 410),
            make_purchase(2, "A", 420),
            make_purchase(None, "A", 430),
            make_purchase(1, "A", 440, ts=None),
            duplicate_purchase,
            duplicate_purchase,
        ],
        product_vectors=[{"productid": "B", "category": "x", "embedding": [1.0]}],
        query_vectors=[
            {"query": "budget comfortable classic x shoe", "embedding": [1.0]}
        ],
    )
    spies = Mock(
        as_of=Mock(wraps=backtest.as_of),
        leaders=Mock(wraps=backtest.leaders_at_sparse_ticks),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(backtest, "as_of", spies.as_of)
        patch.setattr(backtest, "leaders_at_sparse_ticks", spies.leaders)
        spies.result = recommendation_backtest(spark, source_dir)
    return spies


def test_preserves_outcomes_for_null_and_duplicate_keys(replay):
    assert rows(replay.result) == [
        (0, 1, "A", None, None, "not_eligible"),
        (1, 1, "B", "B", "match", "hit"),
        (2, 1, "A", "B", "match", "allowed"),
        (3, 1, None, "A", "fallback", "excluded"),
        (4, 2, "A", None, None, "not_eligible"),
        (5, 2, "A", None, None, "no_product"),
        # The offset is the purchase's join key, so duplicates fan out when joined to recommendations and outcomes.
        *[(20, 1, "A", "A", "fallback", "hit")] * 8,
    ]


def test_fallback_is_computed_only_for_unmatched_purchases(replay):
    ticks_df = replay.leaders.call_args.args[0]
    assert rows(ticks_df, "tick") == [
        (at(seconds) * 1000,) for seconds in (400, 420, 500)
    ]


def test_unused_columns_are_pruned_from_timelines(replay):
    timeline_columns = {
        column
        for call in replay.as_of.call_args_list
        for column in call.args[1].columns
    }
    assert {"recent_searches", "eff_price"} <= timeline_columns
    assert not timeline_columns & {
        "recent_page_views",
        "last_end",
        "name",
        "brand",
        "stock_trend",
        "avg_rating",
    }
