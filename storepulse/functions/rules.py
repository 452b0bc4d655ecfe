"""The store's business rules as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse import settings
from storepulse.functions.nulls import null_to_zero


def _label_by_thresholds(
    value: Column, thresholds: Sequence[tuple[str, int | None]]
) -> Column:
    *bounded_buckets, (default_label, _) = thresholds
    case_expr = F
    for label, upper_bound in bounded_buckets:
        case_expr = case_expr.when(value < upper_bound, label)
    return case_expr.otherwise(default_label)


def price_sensitivity(mean_price: Column) -> Column:
    """Return the price sensitivity label for a user who spends ``mean_price`` per order."""
    return _label_by_thresholds(mean_price, settings.SENSITIVITY_THRESHOLDS)


def stock_trend(stock: Column) -> Column:
    """Classify the stock level as low, medium or high."""
    return _label_by_thresholds(stock, settings.STOCK_THRESHOLDS)


def price_tier(price: Column) -> Column:
    """Return the price tier label used in search documents and queries."""
    return _label_by_thresholds(price, settings.PRICE_TIER_THRESHOLDS)


def demand_score(total_orders: Column) -> Column:
    """Compute the lifetime demand score, with no cap or time decay."""
    return null_to_zero(total_orders) / float(settings.ORDERS_PER_DEMAND_POINT)


def effective_price() -> Column:
    """Return a product's unrounded current price: the sale price if on sale, else the list price, else 0."""
    return F.coalesce(
        F.when(F.col("on_sale"), F.col("sale_price")), "price", F.lit(0.0)
    )


def rounded_effective_price() -> Column:
    """Return the effective price rounded half up to cents, as used for price band checks."""
    return F.round(effective_price(), 2)


def is_available(stock: Column) -> Column:
    """Check whether a product is available. Only a stock of exactly 0 is sold out; null and negative counts are not."""
    return ~stock.eqNullSafe(0)


def in_price_band(sensitivity: Column, price: Column) -> Column:
    """Check whether ``price`` is in the band for a lowercase ``sensitivity`` label. Unrecognized labels give false."""
    case_expr = F
    for label, (min_price, max_price) in settings.PRICE_BANDS.items():
        meets_min = F.lit(True) if min_price is None else price >= min_price
        meets_max = F.lit(True) if max_price is None else price <= max_price
        case_expr = case_expr.when(sensitivity == label, meets_min & meets_max)
    return case_expr.otherwise(False)


def has_known_sensitivity() -> Column:
    """Check whether a user is eligible for recommendations. An unknown or null sensitivity does not qualify."""
    return F.col("price_sensitivity") != settings.UNKNOWN


def is_valid_user() -> Column:
    """Check whether a user counts as valid in the metrics. Legacy records with a null sensitivity are valid."""
    return ~F.col("price_sensitivity").eqNullSafe(settings.UNKNOWN)


def promotion_channel(on_sale: Column, trend: Column) -> Column:
    """Choose the channel: email for products on sale, push notification for low stock, otherwise homepage banner."""
    return (
        F.when(on_sale, "email")
        .when(trend == "low", "push_notification")
        .otherwise("homepage_banner")
    )
