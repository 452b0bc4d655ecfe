"""Lifetime order statistics. Every cart row counts as an order, including returns and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import rules
from storepulse.functions.clock import minute_of, minute_to_timestamp
from storepulse.functions.money import Total
from storepulse.functions.nulls import filled, null_to_unknown, null_to_zero
from storepulse.operators.intent import COUNTED_EVENTS, get_intent_for_windows
from storepulse.operators.joins import as_of, lookup
from storepulse.operators.ordered import running_sum, with_running
from storepulse.settings import PURCHASE, RETURN


def order_totals(order_marker: Column | str = "*") -> list[Column]:
    """Return aggregate expressions over a user's cart rows.

    If the input also contains non-order rows, ``order_marker`` must be null on those rows.
    """
    spend = Total(*map(F.sum, Total.of(F.col("price"))))
    priced_count = F.count("price")
    return [
        F.count(order_marker).alias("total_orders"),
        F.count_if(F.col("action") == PURCHASE).alias("total_purchases"),
        F.count_if(F.col("action") == RETURN).alias("total_returns"),
        spend.mean(priced_count).alias("avg_order_price"),
        spend.mean(priced_count, rules.price_sensitivity).alias("price_sensitivity"),
    ]


def user_orders(carts: DataFrame) -> DataFrame:
    """Aggregate order counts, average price and price sensitivity per user."""
    return carts.where(filled("userid")).groupBy("userid").agg(*order_totals())


def aggregate_product_orders(carts: DataFrame) -> DataFrame:
    """Aggregate the order count and demand score per ordered product."""
    order_count = F.count("*")
    by_product = carts.where(filled("productid")).groupBy("productid")
    return by_product.agg(
        order_count.alias("total_orders"),
        rules.demand_score(order_count).alias("demand_score"),
    )


def aggregate_entity_order_totals(carts: DataFrame) -> DataFrame:
    """Compute user and product totals in one aggregation, so a stream needs only one state store and checkpoint."""
    user_struct = F.struct(
        F.lit("user").alias("entity"),
        F.col("userid").cast("string").alias("entity_id"),
        "action",
        "price",
    )
    product_struct = F.struct(
        F.lit("product").alias("entity"),
        F.col("productid").alias("entity_id"),
        F.lit(None).alias("action"),
        F.lit(None).alias("price"),
    )
    totals = (
        carts.select(F.inline(F.array(user_struct, product_struct)))
        .where(filled("entity_id"))
        .groupBy("entity", "entity_id")
        .agg(*order_totals())
    )
    user_only_columns = (
        "total_purchases",
        "total_returns",
        "avg_order_price",
        "price_sensitivity",
    )
    return totals.withColumns(
        {
            name: F.when(F.col("entity") == "user", F.col(name))
            for name in user_only_columns
        }
    )


def with_prior_order_stats(carts: DataFrame) -> DataFrame:
    """Add ``prior_orders``, ``prior_spend`` and ``prior_sensitivity``, computed from each user's earlier orders.

    Rows with a null ``userid`` are dropped.
    """
    running_sums = {
        name: running_sum(part)
        for name, part in Total.of(F.col("price"))._asdict().items()
    }
    history = with_running(
        carts.where(filled("userid")),
        ["userid"],
        ["log_offset"],
        inclusive=False,
        prior_orders=running_sum(F.lit(1)),
        priced=running_sum(F.col("price").isNotNull().cast("int")),
        **running_sums,
    )
    spend = Total(*map(F.col, running_sums))
    priced_count = F.col("priced")
    sensitivity = null_to_unknown(
        F.when(
            F.col("prior_orders") > 0, spend.mean(priced_count, rules.price_sensitivity)
        )
    )
    return history.select(
        *carts.columns,
        "prior_orders",
        spend.mean(priced_count).alias("prior_spend"),
        sensitivity.alias("prior_sensitivity"),
    )


def profile_at_order(carts: DataFrame, clicks: DataFrame) -> DataFrame:
    """Enrich each cart event with the user's intent in the preceding window and their prior price sensitivity."""
    history = with_prior_order_stats(
        carts.select("log_offset", "userid", "ts", "price")
    )
    end_minute = minute_of(F.col("ts"))
    intent = get_intent_for_windows(
        carts.where(filled("userid", "ts")).withColumn("end_minute", end_minute), clicks
    )
    orders = history.where(filled("ts")).withColumn("end_minute", end_minute)
    return lookup(orders, intent, ["userid", "end_minute"]).select(
        "log_offset",
        "userid",
        minute_to_timestamp(F.col("end_minute")).alias("window_end"),
        *[null_to_zero(name).alias(name) for name in COUNTED_EVENTS],
        null_to_unknown("active_interest_category").alias("active_interest_category"),
        "prior_orders",
        "prior_sensitivity",
    )


def order_price_check(carts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare the price paid in each cart event with the effective inventory price as of the event's arrival."""
    orders = carts.select(
        "log_offset", "logged_at", "productid", F.col("price").alias("paid")
    )
    prices = inventory.select(
        "log_offset",
        "logged_at",
        "productid",
        rules.rounded_effective_price().alias("eff_price"),
    )
    paid_price = F.round("paid", 2)
    effective_price = F.col("offer.eff_price")
    status = (
        F.when(F.col("offer").isNull(), "no_inventory")
        .when(paid_price.isNull(), "no_price")
        .when(paid_price == effective_price, "equal")
        .when(paid_price < effective_price, "under")
        .otherwise("over")
    )
    return as_of(orders, prices, "productid", "offer").select(
        "log_offset",
        "productid",
        "paid",
        F.col("offer.log_offset").alias("inventory_offset"),
        effective_price.alias("eff_price"),
        status.alias("status"),
    )
