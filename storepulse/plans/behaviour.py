"""Reports on shopper behaviour: sessions, orders, interest shifts and late-arriving clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import intent, orders, sessions, sketches
from storepulse.sources.tables import read_table, read_tables


def session_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each browsing session as a funnel of search, view, cart add and purchase."""
    return sessions.session_funnel(
        *read_tables(spark, source, "clickstream", "cart_updates")
    )


def co_viewed_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five co-viewed products for each product, flagging those listed in its metadata."""
    return sessions.find_co_viewed_products(
        *read_tables(spark, source, "clickstream", "product_metadata")
    )


def interest_shifts(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often shoppers' active category changes, which indicates how fast recommendations go stale."""
    return intent.interest_shifts(read_table(spark, source, "clickstream"))


def late_click_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return late-arriving clicks with the number of windows each one missed."""
    return intent.find_late_clicks(read_table(spark, source, "clickstream"))


def profile_at_order(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each cart event with the shopper's intent and price sensitivity as of just before the event."""
    return orders.profile_at_order(
        *read_tables(spark, source, "cart_updates", "clickstream")
    )


def order_price_check(spark: SparkSession, source: str) -> DataFrame:
    """Compare each cart event's price with the catalog price as of its arrival time."""
    return orders.order_price_check(
        *read_tables(spark, source, "cart_updates", "inventory")
    )


def approx_category_audience(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct shoppers per category and sliding window."""
    return sketches.estimate_category_audience(read_table(spark, source, "clickstream"))


def approx_order_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate order price quantiles per category, for reviewing the fixed price bands."""
    return sketches.estimate_order_price_quantiles(
        *read_tables(spark, source, "cart_updates", "inventory")
    )


def approx_frequent_searches(spark: SparkSession, source: str) -> DataFrame:
    """Return the most frequent search terms with approximate counts."""
    return sketches.estimate_frequent_searches(read_table(spark, source, "clickstream"))
