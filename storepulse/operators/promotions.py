"""Rank products for promotion, assign marketing channels and render the promotion report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import rules
from storepulse.functions.clock import tick_to_timestamp
from storepulse.functions.money import plain_decimal, two_decimals
from storepulse.functions.nulls import null_to_false, null_to_zero
from storepulse.functions.text import fill
from storepulse.operators.history import get_top_k_per_tick
from storepulse.operators.ordered import top_k_overall, with_rank
from storepulse.operators.snapshots import drop_tombstones
from storepulse.settings import (
    NUM_PROMOTED_PRODUCTS,
    PROMOTION_INTERVAL_SECONDS,
    URGENT_STOCK_THRESHOLD,
)

SIGNAL_COLUMNS = ("stock", "stock_trend", "demand_score", "on_sale", "avg_rating")

# Report format: a heading, then one entry per product. Downstream consumers depend on this exact text.
REPORT_HEADING = f"Top {NUM_PROMOTED_PRODUCTS} products to promote right now:"
REPORT_ENTRY_TEMPLATE = """{rank}. {name} ({productid})
Reason: {reason}
Recommended channel: {channel}
Expected impact: {impact}"""
DEFAULT_REASON_TEMPLATE = (
    "stock={stock}, stock_trend={stock_trend}, demand_score={demand_score}, {sale}"
)
DEFAULT_IMPACT = (
    "prioritize live demand while inventory and pricing signals are current"
)
SALE_NOTE = "sale price ${amount}"
NO_SALE_NOTE = "not on sale"
MISSING_VALUE = "None"


def urgency_sort_order() -> list[Column]:
    """Return the sort order: low stock first, then demand, sale status and rating, with product ID as tiebreaker."""
    return [
        F.col("stock_trend").eqNullSafe("low").desc(),
        (null_to_zero("stock") <= URGENT_STOCK_THRESHOLD).desc(),
        F.round(null_to_zero("demand_score"), 4).desc(),
        null_to_false("on_sale").desc(),
        null_to_zero("avg_rating").desc(),
        F.col("productid"),
    ]


def rank_products_for_promotion(products: DataFrame) -> DataFrame:
    """Return every product with its urgency ``rank`` and marketing ``channel``."""
    signals = products.select("productid", "name", *SIGNAL_COLUMNS).withColumn(
        "on_sale", null_to_false("on_sale")
    )
    return with_rank(signals, [], urgency_sort_order(), "rank").select(
        "productid", "rank", "name", *SIGNAL_COLUMNS, _channel_column()
    )


def select_promotion_candidates(
    products: DataFrame, limit: int = NUM_PROMOTED_PRODUCTS
) -> DataFrame:
    """Return the top ``limit`` products by urgency, without a full sort of the catalog."""
    top_products = top_k_overall(
        products.withColumn("on_sale", null_to_false("on_sale")),
        urgency_sort_order(),
        limit,
    )
    return top_products.select(
        "rank", "productid", "name", *SIGNAL_COLUMNS, "sale_price", _channel_column()
    )


def promotion_report(candidates: DataFrame, **overrides: Column) -> DataFrame:
    """Render the output of ``select_promotion_candidates`` as one row of ``productids`` and ``recommendation`` text.

    A non-null ``reason`` or ``impact`` in ``overrides`` replaces the default text.
    """
    sale_note = F.coalesce(
        fill(SALE_NOTE, amount=two_decimals(F.col("sale_price"))), F.lit(NO_SALE_NOTE)
    )
    template_fields = {
        "reason": fill(
            DEFAULT_REASON_TEMPLATE,
            MISSING_VALUE,
            demand_score=plain_decimal(F.col("demand_score")),
            sale=sale_note,
        ),
        "impact": F.lit(DEFAULT_IMPACT),
    }
    template_fields |= {
        name: F.coalesce(text, template_fields[name])
        for name, text in overrides.items()
    }
    entry = fill(REPORT_ENTRY_TEMPLATE, MISSING_VALUE, **template_fields)
    entries = F.sort_array(
        F.collect_list(F.struct("rank", "productid", entry.alias("text")))
    )
    return candidates.agg(
        entries["productid"].alias("productids"),
        F.concat_ws("\n\n", F.lit(REPORT_HEADING), entries["text"]).alias(
            "recommendation"
        ),
    )


def promotion_history(
    product_log: DataFrame, interval_seconds: int = PROMOTION_INTERVAL_SECONDS
) -> DataFrame:
    """Return the top-ranked products at each refresh that followed a change in the product changelog."""
    versions = drop_tombstones(product_log).select(
        "productid", "log_offset", "logged_at", *SIGNAL_COLUMNS
    )
    top_products = get_top_k_per_tick(
        versions,
        "productid",
        urgency_sort_order(),
        NUM_PROMOTED_PRODUCTS,
        interval_seconds,
    )
    return top_products.select(
        tick_to_timestamp(F.col("tick"), interval_seconds).alias("refreshed_at"),
        "rank",
        "productid",
        _channel_column(),
    )


def _channel_column() -> Column:
    return rules.promotion_channel(F.col("on_sale"), F.col("stock_trend")).alias(
        "channel"
    )
