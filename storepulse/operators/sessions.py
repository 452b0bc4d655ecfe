"""Session analytics: the conversion funnel and co-viewed products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import MINUTE_MS
from storepulse.functions.nulls import filled, null_to_false, null_to_zero
from storepulse.operators.frames import spread, union_by_name
from storepulse.operators.joins import flag_followed_within, lookup
from storepulse.operators.kernels import shared_members
from storepulse.operators.nearest import find_top_matches
from storepulse.operators.ordered import top_k_overall, top_k_per_group
from storepulse.operators.snapshots import get_latest_products
from storepulse.settings import (
    CART_ADD,
    INTENT_WINDOW_MINUTES,
    PURCHASE,
    SEARCH,
    NUM_SEARCH_RESULTS,
    VIEW,
)
from storepulse.workspace import materialize

SESSION_KEYS = ["userid", "session_id"]

# Target number of products per basket. A session with more products is "long" and needs several baskets.
BASKET_SIZE = 256
# Up to this many of the longest long sessions are "giant" and are scored with matrix operations, which in the worst
# case costs the same as enumerating their product pairs.
MAX_GIANT_SESSIONS = 512


def session_aggregates() -> list[Column]:
    """Return aggregate expressions for a session's first and last timestamps and its counts by event type."""
    event_types = {"searches": SEARCH, "page_views": VIEW, "cart_adds": CART_ADD}
    counts = [
        F.count_if(F.col("event_type") == event_type).alias(name)
        for name, event_type in event_types.items()
    ]
    return [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *counts]


def session_funnel(clicks: DataFrame, carts: DataFrame) -> DataFrame:
    """Summarize each session's activity and its furthest funnel ``stage``: search, view, cart or purchase."""
    clicks = clicks.where(filled(*SESSION_KEYS, "ts"))
    cart_adds = clicks.where(
        (F.col("event_type") == CART_ADD) & filled("productid")
    ).select(*SESSION_KEYS, "productid", "ts")
    purchases = carts.where(F.col("action") == PURCHASE)
    attribution_window_ms = INTENT_WINDOW_MINUTES * MINUTE_MS + 1
    conversions = (
        flag_followed_within(
            cart_adds,
            purchases,
            ["userid", "productid"],
            F.col("ts"),
            attribution_window_ms,
            "bought",
        )
        .where("bought")
        .groupBy(*SESSION_KEYS)
        .agg(F.count_distinct("productid").alias("products_bought"))
    )
    stage = (
        F.when(F.col("products_bought") > 0, "purchase")
        .when(F.col("cart_adds") > 0, "cart")
        .when(F.col("page_views") > 0, "view")
        .when(F.col("searches") > 0, "search")
        .otherwise("other")
    )
    sessions = (
        clicks.groupBy(*SESSION_KEYS)
        .agg(*session_aggregates())
        .join(conversions, SESSION_KEYS, "left")
    )
    return sessions.fillna(0, "products_bought").withColumn("stage", stage)


def find_co_viewed_products(
    clicks: DataFrame,
    metadata: DataFrame,
    k: int = NUM_SEARCH_RESULTS,
    basket_size: int = BASKET_SIZE,
    max_giant_sessions: int = MAX_GIANT_SESSIONS,
) -> DataFrame:
    """Return each product's top ``k`` co-viewed products, flagging those listed as similar in its metadata.

    Shared-session counts are exact for sessions of any length. A regular session adds one to each of its product
    pairs, with partial aggregation before the shuffle. Giant sessions, such as those from crawlers, add only ``k + 1``
    rows per product; see ``_count_pairs_with_long_sessions``.
    """
    view_events = clicks.where(
        (F.col("event_type") == VIEW) & filled(*SESSION_KEYS, "productid")
    )
    views = materialize(view_events.select(*SESSION_KEYS, "productid").distinct())
    session_sizes = views.groupBy(*SESSION_KEYS).count()
    long_sessions = materialize(session_sizes.where(F.col("count") > basket_size))
    if long_sessions.isEmpty():
        pair_counts = _count_pairs(_build_short_session_baskets(views))
    else:
        pair_counts = _count_pairs_with_long_sessions(
            views, long_sessions, k, basket_size, max_giant_sessions
        )

    top_pairs = top_k_per_group(
        pair_counts, ["productid"], [F.desc("sessions"), "other_productid"], k
    )
    is_listed = null_to_false(
        F.array_contains("similar_products", F.col("other_productid"))
    )
    return top_pairs.join(
        get_latest_products(metadata, "similar_products"), "productid", "left"
    ).select(
        "productid", "rank", "other_productid", "sessions", is_listed.alias("listed")
    )


def _count_pairs_with_long_sessions(
    views: DataFrame,
    long_sessions: DataFrame,
    k: int,
    basket_size: int,
    max_giant_sessions: int,
) -> DataFrame:
    """Count shared sessions for a set of candidate pairs that is guaranteed to include every product's top ``k``.

    A product's mask lists the giant sessions it appears in. A product that co-occurs with it only in giant sessions
    can reach its top ``k`` only by also being in the top ``k`` by mask overlap. Tasks therefore score each distinct
    mask against the ``k + 1`` lowest product IDs of every mask and emit only the top matches. The remaining long
    sessions are split into baskets, and their pairs are enumerated one basket pair at a time.
    """
    giant_sessions = top_k_overall(
        long_sessions, [F.desc("count"), *SESSION_KEYS], max_giant_sessions
    ).drop("count")
    session_layout = long_sessions.join(
        giant_sessions, SESSION_KEYS, "left"
    ).withColumn("baskets", F.ceil(F.col("count") / basket_size))
    tagged_views = materialize(
        lookup(views, session_layout.drop("count"), SESSION_KEYS)
    )

    mask = F.sort_array(F.collect_list("rank")).alias("mask")
    masks = materialize(
        tagged_views.where(filled("rank")).groupBy("productid").agg(mask)
    )
    mask_features = masks.withColumns(
        {"probe": F.col("mask"), "features": F.col("mask"), "category": F.lit("")}
    )
    representatives = top_k_per_group(mask_features, ["mask"], ["productid"], k + 1)
    top_matches = find_top_matches(
        representatives.where(F.col("rank") == 1),
        representatives,
        shared_members,
        k + 1,
    )
    matches_by_mask = top_matches.groupBy(F.col("probe").alias("mask")).agg(
        F.collect_list("productid").alias("others")
    )
    mask_candidates = lookup(masks, matches_by_mask, ["mask"]).select(
        F.array("productid").alias("own"), "others"
    )

    def build_baskets(name: str) -> DataFrame:
        basket_id = F.pmod(F.xxhash64("productid"), "baskets").alias(f"{name}_basket")
        long_session_views = tagged_views.where(filled("baskets") & ~filled("rank"))
        return long_session_views.groupBy(*SESSION_KEYS, basket_id).agg(
            F.collect_list("productid").alias(name)
        )

    long_basket_pairs = spread(
        lookup(build_baskets("own"), build_baskets("others"), SESSION_KEYS, "inner"),
        *SESSION_KEYS,
        "own_basket",
        "others_basket",
    )
    basket_pairs = union_by_name(
        _build_short_session_baskets(tagged_views.where(~filled("baskets"))),
        long_basket_pairs.withColumn("weight", F.lit(1)),
    )
    pair_counts = _count_pairs(
        union_by_name(basket_pairs, mask_candidates.withColumn("weight", F.lit(0)))
    )

    other_masks = masks.toDF("other_productid", "other_mask")
    pairs_with_masks = lookup(
        lookup(pair_counts, masks, ["productid"]), other_masks, ["other_productid"]
    )
    mask_overlap = null_to_zero(F.array_size(F.array_intersect("mask", "other_mask")))
    return pairs_with_masks.select(
        "productid",
        "other_productid",
        (F.col("sessions") + mask_overlap).alias("sessions"),
    )


def _build_short_session_baskets(views: DataFrame) -> DataFrame:
    """Collect each session's products into one basket. ``views`` must contain only short sessions."""
    baskets = (
        spread(views, *SESSION_KEYS)
        .groupBy(*SESSION_KEYS)
        .agg(F.collect_list("productid").alias("own"))
    )
    return baskets.select("own", F.col("own").alias("others"), F.lit(1).alias("weight"))


def _count_pairs(basket_pairs: DataFrame) -> DataFrame:
    return (
        basket_pairs.select(F.explode("own").alias("productid"), "others", "weight")
        .select("productid", F.explode("others").alias("other_productid"), "weight")
        .where(F.col("productid") != F.col("other_productid"))
        .groupBy("productid", "other_productid")
        .agg(F.sum("weight").alias("sessions"))
    )
