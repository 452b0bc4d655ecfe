"""Backtest the recommendation rule using point-in-time profiles from just before each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import minute_of
from storepulse.functions.nulls import filled
from storepulse.operators import recommend
from storepulse.operators.catalog import (
    SEGMENT_KEYS,
    demand_sort_order,
    build_product_catalog,
    get_segment_offers,
)
from storepulse.operators.frames import union_by_name
from storepulse.operators.history import leaders_at_sparse_ticks
from storepulse.operators.intent import compute_intent_runs
from storepulse.operators.joins import as_of, lookup
from storepulse.operators.orders import with_prior_order_stats
from storepulse.operators.search import SEARCH_KEYS, similar_products
from storepulse.settings import PURCHASE
from storepulse.workspace import materialize

# ``as_of`` orders versions by these columns. It also sorts and materializes all others, so prune unused ones first.
_LOG_POSITION_COLUMNS = ("logged_at", "log_offset")


def backtest(
    clicks: DataFrame,
    carts: DataFrame,
    history: DataFrame,
    product_vectors: DataFrame,
    query_vectors: DataFrame,
) -> DataFrame:
    """Return the rule's recommendation for each purchase, and whether the purchase was a hit, allowed or excluded.

    ``history`` is a materialized ``product_profile_history``. No catalog snapshots are rebuilt: each purchase looks
    up the versions of six products, and if none matches, the fallback is derived from the validity intervals of all
    versions. A tick is one microsecond.
    """
    orders = with_prior_order_stats(carts).where(
        (F.col("action") == PURCHASE) & filled("ts")
    )
    purchases = materialize(
        orders.withColumnsRenamed({"log_offset": "purchase", "productid": "bought_id"})
    )
    shoppers = materialize(_get_shoppers_as_of_purchase(purchases, clicks))
    # A version only becomes visible one tick after it takes effect.
    validity_intervals = history.withColumns(
        {
            "tick": F.unix_micros("valid_from") + 1,
            "until": F.unix_micros("valid_to") + 1,
        }
    )
    versions = build_product_catalog(validity_intervals, "tick", "until")

    search_results = lookup(
        shoppers,
        similar_products(shoppers, query_vectors, product_vectors),
        SEARCH_KEYS,
        "inner",
    )
    candidates = union_by_name(
        search_results.drop("rank"),
        shoppers.withColumn("productid", F.col("bought_id")),
    )
    qualified = materialize(_filter_qualified_as_of_purchase(candidates, versions))
    matches = recommend.best_match(
        qualified.where(filled("similarity_score")), keys=["purchase"]
    )
    allowed_purchases = qualified.where(~filled("similarity_score")).select(
        "purchase", F.lit(True).alias("is_allowed")
    )

    segment_tick_keys = [*SEGMENT_KEYS, "tick"]
    search_outcomes = materialize(
        shoppers.select("purchase", *segment_tick_keys)
        .join(
            matches.select("purchase", F.col("productid").alias("match")),
            "purchase",
            "left",
        )
        .join(allowed_purchases, "purchase", "left")
    )
    matched = search_outcomes.where(filled("match"))
    unmatched = search_outcomes.where(~filled("match"))
    offers = get_segment_offers(versions).select(
        *segment_tick_keys, "until", "productid", "demand_score"
    )
    top_products = leaders_at_sparse_ticks(
        unmatched.select(*segment_tick_keys).distinct(),
        offers,
        SEGMENT_KEYS,
        demand_sort_order(),
        1,
    )
    fallbacks = lookup(
        unmatched,
        top_products.select(*segment_tick_keys, F.col("productid").alias("fallback")),
        segment_tick_keys,
    )
    recommendations = union_by_name(matched, fallbacks).withColumn(
        "is_eligible", F.lit(True)
    )

    recommended_id = F.coalesce("match", "fallback")
    outcome = (
        F.when(~filled("is_eligible"), "not_eligible")
        .when(recommended_id.isNull(), "no_product")
        .when(recommended_id == F.col("bought_id"), "hit")
        .when(F.col("is_allowed"), "allowed")
        .otherwise("excluded")
    )
    basis = F.when(filled("match"), "match").when(filled("fallback"), "fallback")
    return (
        purchases.join(recommendations, "purchase", "left")
        .select("purchase", "userid", "bought_id", recommended_id, basis, outcome)
        .toDF("log_offset", "userid", "bought_id", "picked_id", "basis", "outcome")
    )


def _get_shoppers_as_of_purchase(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    """Build each eligible buyer's context from their prior orders and latest intent window as of the purchase."""
    intent_runs = compute_intent_runs(clicks).withColumns(
        dict.fromkeys(["logged_at", "log_offset"], F.col("first_end"))
    )
    buyers = purchases.select(
        "purchase",
        "userid",
        "bought_id",
        F.unix_micros("logged_at").alias("tick"),
        minute_of(F.col("ts")).alias("logged_at"),
        F.col("prior_spend").alias("avg_order_price"),
        F.col("prior_sensitivity").alias("price_sensitivity"),
    )
    intent_history = intent_runs.select(
        "userid",
        *_LOG_POSITION_COLUMNS,
        "recent_searches",
        "recent_cart_adds",
        "active_interest_category",
    )
    buyers_with_intent = (
        as_of(buyers, intent_history, "userid", "intent")
        .where(filled("intent"))
        .select("*", "intent.*")
    )
    return recommend.build_shopper_context(
        buyers_with_intent, "purchase", "bought_id", "tick"
    )


def _filter_qualified_as_of_purchase(
    candidates: DataFrame, versions: DataFrame
) -> DataFrame:
    """Keep the ``candidates`` that passed the buyer's guardrails at the time of each purchase."""
    timestamped_versions = versions.withColumns(
        dict.fromkeys(["logged_at", "log_offset"], F.col("tick"))
    )
    product_history = timestamped_versions.select(
        "productid",
        *_LOG_POSITION_COLUMNS,
        "category",
        "eff_price",
        "stock",
        "demand_score",
    )
    candidate_columns = ["purchase", "productid", "similarity_score"]
    timestamped_candidates = candidates.select(
        *candidate_columns,
        F.struct(*SEGMENT_KEYS).alias("segment"),
        F.col("tick").alias("logged_at"),
    )
    products = as_of(
        timestamped_candidates, product_history, "productid", "version"
    ).select(*candidate_columns, "segment", "version.*")
    return (
        get_segment_offers(products)
        .where(F.struct(*SEGMENT_KEYS) == F.col("segment"))
        .select(*candidate_columns, "demand_score")
    )
