"""Tests for catalog ordering, filtering, promotions and KPIs on a six-product example."""

from __future__ import annotations

import pytest

from storepulse.operators import catalog, metrics, profiles, promotions
from tests.support import make_df, rows

COLUMNS = (
    "productid",
    "category",
    "price",
    "sale_price",
    "on_sale",
    "stock",
    "orders",
    "avg_rating",
)
PRODUCTS = [
    ("A", "running", 110.0, 90.0, True, 19, 10, 4.5),
    ("B", "running", 120.0, None, False, 20, 150, 4.0),
    ("C", "running", 80.0, None, False, 0, 30, 4.8),
    ("D", "lifestyle", 70.0, None, True, 50, 5, 0.0),
    ("E", "lifestyle", 130.0, 99.0, False, 49, 5, 4.9),
    ("F", "running", 100.0, None, False, None, 0, 4.1),
]


@pytest.fixture(scope="module")
def products(spark):
    records = [dict(zip(COLUMNS, product)) for product in PRODUCTS]
    carts = make_df(
        spark,
        "cart_updates",
        [record for record in records for _ in range(record["orders"])],
    )
    inventory, metadata = (
        make_df(spark, table, records) for table in ("inventory", "product_metadata")
    )
    return spark.createDataFrame(
        profiles.live_product_profile(inventory, carts, metadata).toArrow()
    )


def join_ids_by_rank(df, rank_col: str = "rank") -> str:
    return "".join(productid for _, productid in rows(df, rank_col, "productid"))


def test_catalog_is_sorted_by_category_then_sale_then_demand(products):
    assert (
        join_ids_by_rank(
            catalog.with_catalog_position(catalog.build_product_catalog(products)),
            "position",
        )
        == "DEABCF"
    )


@pytest.mark.parametrize(
    ("sensitivity", "spend", "expected"), [("high", 70, "DA"), ("medium", 105, "FBA")]
)
def test_qualified_products_are_ranked_by_distance_from_average_spend(
    products, sensitivity, spend, expected
):
    ranked = catalog.rank_catalog_by_spend(
        catalog.build_product_catalog(products), {sensitivity: spend}
    )
    assert join_ids_by_rank(ranked) == expected


def test_promotion_ranking_keeps_out_of_stock_products_and_treats_null_stock_as_zero(
    products,
):
    assert (
        join_ids_by_rank(promotions.rank_products_for_promotion(products)) == "CABFDE"
    )


def test_promotion_report_text(products):
    report = promotions.promotion_report(
        promotions.select_promotion_candidates(products, limit=2)
    ).first()
    assert report.recommendation.split("\n") == [
        "Top 3 products to promote right now:",
        "",
        "1. None (C)",
        "Reason: stock=0, stock_trend=low, demand_score=0.3, not on sale",
        "Recommended channel: push_notification",
        f"Expected impact: {promotions.DEFAULT_IMPACT}",
        "",
        "2. None (A)",
        "Reason: stock=19, stock_trend=low, demand_score=0.1, sale price $90.00",
        "Recommended channel: email",
        f"Expected impact: {promotions.DEFAULT_IMPACT}",
    ]


def test_kpis_use_sale_price_only_when_on_sale(products):
    assert tuple(metrics.compute_product_kpis(products).first()) == (6, 2, 2, 590 / 6)
