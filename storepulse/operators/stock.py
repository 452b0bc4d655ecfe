"""Inventory operators: stock level periods, low-stock alerts, and allocation of limited stock to shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import rules
from storepulse.functions.nulls import filled
from storepulse.operators.catalog import SEGMENT_KEYS, demand_sort_order
from storepulse.operators.frames import explode_range
from storepulse.operators.joins import lookup
from storepulse.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_rank,
    with_running,
)
from storepulse.settings import PRICE_BANDS, STOCK_THRESHOLDS


def stock_level_spells(inventory: DataFrame) -> DataFrame:
    """Return each product's contiguous periods of low, medium or high stock.

    This is a gaps-and-islands problem. All versions in a period share the same next version at a different level,
    so a single pass in descending offset order yields both the grouping key and the end time of each period.
    """
    trend = F.col("stock_trend")
    levels = [level for level, _ in STOCK_THRESHOLDS]
    versions = inventory.where(filled("productid")).select(
        "productid",
        "log_offset",
        "logged_at",
        "stock",
        rules.stock_trend(F.col("stock")).alias("stock_trend"),
    )
    next_by_level = {
        level: running_min(F.when(trend == level, F.struct("log_offset", "logged_at")))
        for level in levels
    }
    with_next = with_running(
        versions, ["productid"], [F.desc("log_offset")], inclusive=True, **next_by_level
    )
    next_change = F.least(*[F.when(trend != level, F.col(level)) for level in levels])
    periods = with_next.groupBy(
        "productid", "stock_trend", next_change.alias("next_change")
    ).agg(
        F.min("log_offset").alias("start_offset"),
        F.min_by("logged_at", "log_offset").alias("valid_from"),
        F.count("*").alias("versions"),
        F.min("stock").alias("min_stock"),
    )
    valid_to = F.col("next_change.logged_at").alias("valid_to")
    return periods.select(
        "productid",
        "start_offset",
        "stock_trend",
        "valid_from",
        valid_to,
        "versions",
        "min_stock",
    )


def low_stock_alerts(inventory: DataFrame) -> DataFrame:
    """Return an alert, with its promotion channel, for each version where a product's stock drops to the low level."""
    versions = inventory.where(filled("productid")).select(
        "log_offset", "logged_at", "productid", "stock", "on_sale"
    )
    previous = running_max(F.struct("log_offset", "stock"))
    with_previous = with_running(
        versions, ["productid"], ["log_offset"], inclusive=False, previous=previous
    )
    level = rules.stock_trend(F.col("stock"))
    previous_level = rules.stock_trend(F.col("previous.stock"))
    return with_previous.where((level == "low") & (previous_level != "low")).select(
        "log_offset",
        "logged_at",
        "productid",
        "stock",
        F.col("previous.stock").alias("previous_stock"),
        rules.promotion_channel(F.col("on_sale"), level).alias("channel"),
    )


def allocate_stock(shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign each shopper the highest-demand qualified product with stock remaining, or null if there is none.

    Price bands are allocated sequentially, low spenders first because they have the fewest options. Within a
    segment, shoppers are ranked by user id and the remaining units are numbered in demand order (the ``seat``
    column), so the n-th shopper gets the n-th unit. Running sums and one join thus replace a per-shopper loop.
    """
    shopper_counts = shoppers.groupBy("category").agg(
        *[
            F.count_if(F.col("price_sensitivity") == band).alias(f"waiting_{band}")
            for band in PRICE_BANDS
        ]
    )
    available_products = catalog.where(rules.is_available(F.col("stock"))).select(
        "productid",
        "category",
        "eff_price",
        "demand_score",
        F.greatest("stock", F.lit(0)).cast("long").alias("left"),
    )
    supply = lookup(available_products, shopper_counts, ["category"], "inner")
    for band in PRICE_BANDS:
        supply = _allocate_price_band(supply, band)

    allocations = supply.select(
        "category",
        "productid",
        F.inline(F.array(*[f"grant_{band}" for band in PRICE_BANDS])),
    )
    units = explode_range(allocations, F.col("first_seat"), F.col("last_seat"), "seat")

    ranked_shoppers = with_rank(
        shoppers.select("userid", *SEGMENT_KEYS), SEGMENT_KEYS, ["userid"], "seat"
    )
    return ranked_shoppers.join(units, [*SEGMENT_KEYS, "seat"], "left").select(
        "userid", *SEGMENT_KEYS, "productid", "demand_rank"
    )


def _allocate_price_band(supply: DataFrame, band: str) -> DataFrame:
    """Record each product's allocated unit range in ``grant_<band>`` and subtract those units from ``left``."""
    in_band = rules.in_price_band(F.lit(band), F.col("eff_price"))
    eligible_units = F.when(in_band, F.col("left")).otherwise(0)
    with_totals = with_running(
        supply,
        ["category"],
        demand_sort_order(),
        inclusive=False,
        filled=running_sum(eligible_units),
        ahead=running_sum(in_band.cast("int")),
    )
    allocated_units = F.greatest(
        F.least(eligible_units, F.col(f"waiting_{band}") - F.col("filled")), F.lit(0)
    )
    allocation = F.struct(
        F.lit(band).alias("price_sensitivity"),
        (F.col("ahead") + 1).alias("demand_rank"),
        (F.col("filled") + 1).alias("first_seat"),
        (F.col("filled") + allocated_units).alias("last_seat"),
    )
    return with_totals.withColumns(
        {f"grant_{band}": allocation, "left": F.col("left") - allocated_units}
    ).drop("filled", "ahead")
