"""Reports on the current catalog: listings, price qualification, promotions and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import catalog, promotions, stock
from storepulse.operators.recommend import build_shopper_context
from storepulse.operators.requests import extract_tool_calls
from storepulse.plans.profiles import current_products, current_users
from storepulse.sources.tables import read_table
from storepulse.workspace import materialize

# Typical spend per order, by price sensitivity.
TYPICAL_SPEND = {"high": 70, "medium": 105, "low": 150}


def product_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return every current product with its effective price."""
    return catalog.build_product_catalog(current_products(spark, source))


def sorted_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return the catalog with each product's position when sorted by category, sale status and demand."""
    return catalog.with_catalog_position(product_catalog(spark, source))


def price_qualified_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Rank the qualified products for each price sensitivity by closeness to its typical spend."""
    return catalog.rank_catalog_by_spend(product_catalog(spark, source), TYPICAL_SPEND)


def price_qualified_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return the five closest-priced products and the qualifying product count for each price-qualification request."""
    argument_names = ("price_sensitivity", "avg_order_price", "category")
    calls = extract_tool_calls(
        read_table(spark, source, "tool_calls"), "qualified_catalog", *argument_names
    )
    return catalog.find_closest_priced_products(calls, product_catalog(spark, source))


def qualified_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Return the recommendation candidates for each category and price sensitivity, ranked by demand."""
    return catalog.qualified_candidates(product_catalog(spark, source))


def segment_supply(spark: SparkSession, source: str) -> DataFrame:
    """Compare shopper and qualified product counts per segment to identify segments with no supply."""
    return catalog.segment_supply(
        build_shopper_context(current_users(spark, source)),
        product_catalog(spark, source),
    )


def promotion_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all products by promotion urgency and assign each a marketing channel."""
    return promotions.rank_products_for_promotion(current_products(spark, source))


def promotion_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Return the current top three products by promotion urgency, with their ranking signals."""
    return promotions.select_promotion_candidates(current_products(spark, source))


def promotion_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three products in the promotion ranking at each five-minute refresh."""
    return promotions.promotion_history(
        read_table(spark, source, "product_profile_log")
    )


def stock_level_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's history of low, medium and high stock periods."""
    return stock.stock_level_spells(read_table(spark, source, "inventory"))


def stock_limited_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Allocate qualified products to shoppers without exceeding any product's stock."""
    shoppers = materialize(
        build_shopper_context(current_users(spark, source)).select(
            "userid", *catalog.SEGMENT_KEYS
        )
    )
    return stock.allocate_stock(shoppers, product_catalog(spark, source))
