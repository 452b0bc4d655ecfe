"""Recommend one product per eligible user through similarity search, subject to price and stock constraints.

A recommendation depends only on the user's query, category and price sensitivity. There are only a few dozen such
segment-query combinations per category, so each is resolved once and users are never joined to the full catalog.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import rules
from storepulse.functions.money import two_decimals
from storepulse.functions.nulls import (
    empty_to_null,
    filled,
    null_to_empty,
    null_to_unknown,
    null_to_zero,
)
from storepulse.functions.text import fill, replace_line_breaks
from storepulse.operators.catalog import (
    SEGMENT_KEYS,
    demand_sort_order,
    build_product_catalog,
    get_segment_offers,
)
from storepulse.operators.documents import Encoder
from storepulse.operators.frames import union_by_name
from storepulse.operators.joins import lookup
from storepulse.operators.ordered import top_k_per_group
from storepulse.operators.search import (
    SEARCH_KEYS,
    search_with_encoder,
    similar_products,
)
from storepulse.settings import NUM_SEARCH_RESULTS, SIMILARITY_TOLERANCE, UNKNOWN
from storepulse.workspace import materialize

SEGMENT_QUERY_KEYS = [*SEGMENT_KEYS, "query"]
PICK_COLUMNS = ["productid", "basis", "similarity_score", "eff_price", "demand_score"]

QUERY_TEMPLATE = "{tier} {behaviour} {category} shoe"

# Prefixes for the five lines of a published recommendation, in order.
RECOMMENDATION_LABELS = (
    "Product: ",
    "Price: $",
    "Live signal: ",
    "Why this user: ",
    "Stock: ",
)


def filter_eligible_users(users: DataFrame) -> DataFrame:
    """Return the user profiles with a known price sensitivity."""
    return users.where(rules.has_known_sensitivity())


def build_shopper_context(users: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each eligible user's segment, recent activity and search ``query``.

    The query is built from the user's price tier, recent behaviour and category of interest.
    """
    searches = null_to_zero("recent_searches")
    cart_adds = null_to_zero("recent_cart_adds")
    category = null_to_unknown(empty_to_null("active_interest_category"))
    behaviour = (
        F.when(cart_adds > searches, "versatile everyday")
        .when(searches > cart_adds, "trendy popular")
        .otherwise("comfortable classic")
    )
    tier = rules.price_tier(null_to_zero("avg_order_price"))
    return filter_eligible_users(users).select(
        "userid",
        category.alias("category"),
        F.lower("price_sensitivity").alias("price_sensitivity"),
        fill(QUERY_TEMPLATE, tier=tier, behaviour=behaviour, category=category).alias(
            "query"
        ),
        searches.alias("recent_searches"),
        cart_adds.alias("recent_cart_adds"),
        *passthrough_columns,
    )


def find_qualified_candidates(similar: DataFrame, offers: DataFrame) -> DataFrame:
    """Join search results to qualifying offers, returning the candidates for each segment and query."""
    return lookup(similar.drop("rank"), offers, ["productid", "category"], "inner")


def best_match(
    overlap: DataFrame,
    tolerance: float = SIMILARITY_TOLERANCE,
    keys: Sequence[str] = SEGMENT_QUERY_KEYS,
) -> DataFrame:
    """Select the highest-demand product within ``tolerance`` of the best similarity score in each ``keys`` group."""
    # Compare scores as whole thousandths, because 0.8 - 0.75 <= 0.05 is false in floating point.
    scaled_score = F.round(F.col("similarity_score") * 1000)
    score_gap = F.max(scaled_score).over(Window.partitionBy(*keys)) - scaled_score
    candidates = overlap.withColumn("behind", score_gap).where(
        F.col("behind") <= round(tolerance * 1000)
    )
    sort_order = [F.desc("demand_score"), F.desc("similarity_score"), "productid"]
    return top_k_per_group(candidates, keys, sort_order, 1).drop("behind", "rank")


def select_fallback_picks(offers: DataFrame) -> DataFrame:
    """Select each segment's highest-demand qualifying product, used when no search result qualifies."""
    return top_k_per_group(offers, SEGMENT_KEYS, demand_sort_order(), 1).drop("rank")


def recommend(
    shoppers: DataFrame,
    products: DataFrame,
    product_vectors: DataFrame,
    query_vectors: DataFrame,
    k: int = NUM_SEARCH_RESULTS,
    choose: Callable[[DataFrame], DataFrame] = best_match,
) -> DataFrame:
    """Run a vector search for each shopper's query and select a product from the results with ``pick``."""
    return pick(
        shoppers,
        products,
        similar_products(shoppers, query_vectors, product_vectors, k),
        choose,
    )


def recommend_from_index(
    shoppers: DataFrame, products: DataFrame, index: DataFrame, encoder: Encoder
) -> DataFrame:
    """Recommend products from a stored ``index``, adding its results as ``similar_ids`` and ``similar_scores``."""
    requests = (
        shoppers.select(*SEARCH_KEYS)
        .distinct()
        .withColumn("call_id", F.struct(*SEARCH_KEYS))
    )
    search_results = search_with_encoder(requests, index, encoder).select(
        "call_id.*", "rank", "productid", "similarity_score"
    )
    similar = materialize(search_results)
    ranked_results = F.sort_array(
        F.collect_list(F.struct("rank", "productid", "similarity_score"))
    )
    results_by_query = similar.groupBy(*SEARCH_KEYS).agg(ranked_results.alias("found"))
    return lookup(
        pick(shoppers, products, similar), results_by_query, SEARCH_KEYS
    ).withColumns(
        {
            "similar_ids": F.coalesce("found.productid", F.array()),
            "similar_scores": F.coalesce("found.similarity_score", F.array()),
        }
    )


def resolve_recommendation_requests(
    requests: DataFrame, users: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Join each request to its user's recommendation, with a ``status`` that gives the reason if there is none."""
    eligibility = users.select(
        "userid", rules.has_known_sensitivity().eqNullSafe(True).alias("is_eligible")
    )
    status = (
        F.when(~filled("is_eligible"), "no_profile")
        .when(~F.col("is_eligible"), "not_eligible")
        .when(~filled("productid"), "no_product")
        .otherwise("published")
    )
    return lookup(
        requests, eligibility.join(recommendations, "userid", "left"), ["userid"]
    ).select(
        *requests.columns,
        status.alias("status"),
        "productid",
        "basis",
        "recommendation",
    )


def pick(
    shoppers: DataFrame,
    products: DataFrame,
    similar: DataFrame,
    choose: Callable[[DataFrame], DataFrame] = best_match,
) -> DataFrame:
    """Select one product per shopper, with its catalog columns, ``basis`` and ``similarity_score``.

    Shoppers with no qualifying product are dropped. ``similar`` holds the search results for each query and category,
    and ``choose`` reduces the qualifying results to one per segment and query. ``shoppers`` and ``products`` are read
    more than once; materialize them first if they are expensive to compute.
    """
    offers = get_segment_offers(build_product_catalog(products))
    segment_queries = shoppers.select(*SEGMENT_QUERY_KEYS).distinct()
    matches = choose(find_qualified_candidates(similar, offers))
    fallbacks = lookup(
        segment_queries, select_fallback_picks(offers), SEGMENT_KEYS, "inner"
    )
    candidates = union_by_name(
        matches.withColumn("basis", F.lit("match")),
        fallbacks.withColumn("basis", F.lit("fallback")),
    )
    # Materializing gives Spark accurate size statistics, so it can broadcast the picks and avoid shuffling shoppers.
    picks = materialize(
        top_k_per_group(
            candidates, SEGMENT_QUERY_KEYS, [F.col("basis") != "match"], 1
        ).drop("rank")
    )
    return lookup(shoppers, picks, SEGMENT_QUERY_KEYS, "inner")


def with_recommendation_text(
    picks: DataFrame, reason: Column | None = None
) -> DataFrame:
    """Add a ``recommendation`` column that renders each pick in the published five-line plain-text format.

    A non-null ``reason`` replaces the default explanation.
    """
    sale_suffix = F.when(
        F.col("on_sale"),
        fill(" (sale ${amount})", amount=two_decimals(F.col("sale_price"))),
    )
    default_reason = F.when(
        F.col("basis") == "match",
        "this is a close match to their browsing within their price range",
    ).otherwise("this is the most wanted product within their price range")
    reason = default_reason if reason is None else F.coalesce(reason, default_reason)
    line_values = (
        fill("{name} ({productid})", UNKNOWN),
        F.concat(two_decimals(F.col("price")), null_to_empty(sale_suffix)),
        fill(
            "browsing {category}, recent searches {recent_searches}, recent cart adds {recent_cart_adds}",
            UNKNOWN,
        ),
        fill(
            "{price_sensitivity} price sensitivity, and {reason}",
            UNKNOWN,
            reason=reason,
        ),
        fill("{stock} units, {stock_trend} trend", UNKNOWN),
    )
    lines = [
        F.concat(F.lit(label), replace_line_breaks(value))
        for label, value in zip(RECOMMENDATION_LABELS, line_values)
    ]
    return picks.withColumns(
        {
            "product_line": lines[0],
            "price_line": lines[1],
            "stock_line": lines[4],
            "recommendation": F.concat_ws("\n", *lines),
        }
    )


def to_decision_records(recommendations: DataFrame) -> DataFrame:
    """Select the recommendation columns that are persisted alongside the published events."""
    return recommendations.select(
        "userid", *SEGMENT_QUERY_KEYS, *PICK_COLUMNS, "avg_rating", "recommendation"
    )


def with_promotion_report(recommendations: DataFrame, report: DataFrame) -> DataFrame:
    """Append the single-row promotion ``report`` to each shopper's recommendation."""
    report_subquery = report.select(F.struct("productids", "recommendation")).scalar()
    promotion = F.col("report.recommendation")
    return recommendations.withColumn("report", report_subquery).select(
        "userid",
        "productid",
        "basis",
        F.array_contains("report.productids", F.col("productid")).alias(
            "pick_promoted"
        ),
        promotion.alias("promotion"),
        F.concat_ws("\n\n", "recommendation", promotion).alias("recommendation"),
    )
