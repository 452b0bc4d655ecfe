"""User and product profiles. Only users with clicks and products with inventory records get a profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import rules
from storepulse.functions.clock import format_utc_millis
from storepulse.functions.nulls import filled, null_to_unknown, null_to_zero
from storepulse.operators.frames import union_by_name
from storepulse.operators.intent import (
    explode_windows,
    compute_intent_runs,
    latest_intent,
)
from storepulse.operators.joins import lookup
from storepulse.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running,
)
from storepulse.operators.orders import aggregate_product_orders, user_orders
from storepulse.operators.snapshots import get_latest_products
from storepulse.settings import INTENT_WINDOW_MINUTES
from storepulse.sources.schemas import INTENT, OFFER


def to_user_profiles(joined: DataFrame) -> DataFrame:
    """Project joined intent and order totals to the user profile schema, filling null totals with defaults."""
    return joined.select(
        "userid",
        "window_end",
        *INTENT.names,
        F.lit(INTENT_WINDOW_MINUTES).alias("intent_window_minutes"),
        *[
            null_to_zero(name).alias(name)
            for name in ("total_orders", "total_purchases", "total_returns")
        ],
        null_to_zero("avg_order_price").alias("avg_order_price"),
        null_to_unknown(
            F.when(F.col("total_orders") > 0, F.col("price_sensitivity"))
        ).alias("price_sensitivity"),
        _updated_at_column(),
    )


def to_product_profiles(joined: DataFrame, *period_columns: str) -> DataFrame:
    """Project joined offers, order counts and ratings to the product profile schema.

    Null order counts and ratings default to zero.
    """
    return joined.select(
        "productid",
        *period_columns,
        *OFFER.names,
        null_to_zero("total_orders").alias("total_orders"),
        rules.demand_score(F.col("total_orders")).alias("demand_score"),
        rules.stock_trend(F.col("stock")).alias("stock_trend"),
        null_to_zero("avg_rating").alias("avg_rating"),
        _updated_at_column(),
    )


def live_user_profile(clicks: DataFrame, carts: DataFrame) -> DataFrame:
    """Build one profile per user: intent in their latest closed window, lifetime orders and price sensitivity."""
    return to_user_profiles(
        latest_intent(clicks).join(user_orders(carts), "userid", "left")
    )


def build_windowed_user_profiles(clicks: DataFrame, carts: DataFrame) -> DataFrame:
    """Build one profile per user for each window in which they were active."""
    intent_runs = lookup(compute_intent_runs(clicks), user_orders(carts), ["userid"])
    return to_user_profiles(explode_windows(intent_runs)).drop("updated_at")


def live_product_profile(
    inventory: DataFrame, carts: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Build one profile per product: latest offer, lifetime demand and latest rating.

    Each input is reduced to one row per product first, so the joins are one-to-one and reuse that partitioning.
    """
    return to_product_profiles(
        get_latest_products(inventory, *OFFER.names)
        .join(aggregate_product_orders(carts), "productid", "left")
        .join(get_latest_products(metadata, "avg_rating"), "productid", "left")
    )


def product_profile_history(
    inventory: DataFrame, carts: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 history of each product's profile, with ``valid_from`` and ``valid_to`` bounds.

    ``valid_to`` is null for the current version. Each version equals the live profile over the rows logged up to
    that time. Rows with the same ``logged_at`` are applied together, and no-op updates do not create a version.
    """
    group_keys = ["productid", "logged_at"]
    events = union_by_name(
        inventory.select(
            *group_keys, F.struct("log_offset", *OFFER.names).alias("offer")
        ),
        metadata.select(
            *group_keys, F.struct("log_offset", "avg_rating").alias("rating")
        ),
        carts.select(*group_keys, F.lit(1).alias("orders")),
    )
    updates = (
        events.where(filled("productid"))
        .groupBy(*group_keys)
        .agg(
            F.max("offer").alias("offer"),
            F.max("rating").alias("rating"),
            F.count("orders").alias("orders"),
        )
    )
    offer, rating, orders = map(F.col, ("offer", "rating", "orders"))
    running_aggs = {
        "old_offer": running_max(offer),
        "old_rating": running_max(rating),
        "old_orders": running_sum(orders),
    }
    old_offer, old_rating, old_orders = map(F.col, running_aggs)

    def build_state(offer: Column, rating: Column, orders: Column) -> Column:
        fields = [offer[name].alias(name) for name in OFFER.names]
        return F.struct(
            *fields,
            null_to_zero(rating["avg_rating"]).alias("avg_rating"),
            orders.alias("total_orders"),
        )

    new_state = build_state(
        F.greatest(offer, old_offer),
        F.greatest(rating, old_rating),
        old_orders + orders,
    )
    has_changed = F.when(old_offer.isNull(), offer.isNotNull()).otherwise(
        new_state != build_state(old_offer, old_rating, old_orders)
    )
    changes = with_running(
        updates, ["productid"], ["logged_at"], inclusive=False, **running_aggs
    ).where(has_changed)
    versions = changes.select(
        "productid", F.col("logged_at").alias("valid_from"), new_state.alias("state")
    )
    next_valid_from = running_min(F.col("valid_from"))
    history = with_running(
        versions,
        ["productid"],
        [F.desc("valid_from")],
        inclusive=False,
        valid_to=next_valid_from,
    )
    return to_product_profiles(
        history.select("*", "state.*"), "valid_from", "valid_to"
    ).drop("updated_at")


def with_upsert_outcome(
    merged: DataFrame, existing: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Add an ``outcome`` column to ``merged``: inserted, updated or kept.

    ``merged`` is the result of upserting ``updates`` into ``existing``.
    """
    flagged = merged.join(
        existing.select(key, F.lit(True).alias("was_stored")), key, "left"
    ).join(updates.select(key, F.lit(True).alias("is_new")), key, "left")
    outcome = F.when(F.col("is_new") & F.col("was_stored"), "updated").when(
        F.col("is_new"), "inserted"
    )
    return flagged.select(*merged.columns, outcome.otherwise("kept").alias("outcome"))


def profile_coverage(
    clicks: DataFrame, carts: DataFrame, inventory: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Count users and products by the sources they appear in, to explain missing and defaulted profiles."""
    user = F.struct(
        F.lit("user").alias("entity"), F.col("userid").cast("string").alias("id")
    )
    product = F.struct(F.lit("product").alias("entity"), F.col("productid").alias("id"))
    sources = {
        "clicks": clicks.select(F.inline(F.array(user, product))),
        "carts": carts.select(F.inline(F.array(user, product))),
        "inventory": inventory.select(F.inline(F.array(product))),
        "metadata": metadata.select(F.inline(F.array(product))),
    }
    entity_ids = union_by_name(
        *[ids.withColumn("origin", F.lit(name)) for name, ids in sources.items()]
    ).where(filled("id"))
    row_counts = entity_ids.groupBy("entity", "id").agg(
        *[F.count_if(F.col("origin") == name).alias(name) for name in sources]
    )
    return row_counts.groupBy(
        "entity", *[(F.col(name) > 0).alias(f"in_{name}") for name in sources]
    ).agg(
        F.count("*").alias("id_count"),
        F.sum("clicks").alias("click_rows"),
        F.sum("carts").alias("cart_rows"),
    )


def _updated_at_column() -> Column:
    return format_utc_millis(F.current_timestamp()).alias("updated_at")
