"""Audits of published recommendations: text format, guardrail compliance and conversion rates."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import rules
from storepulse.functions.clock import DAY_MS
from storepulse.functions.nulls import (
    empty_to_null,
    filled,
    null_to_empty,
    null_to_false,
    null_to_unknown,
)
from storepulse.operators.events import MERCHANDISING, PERSONALIZATION
from storepulse.operators.joins import as_of, flag_followed_within
from storepulse.operators.recommend import RECOMMENDATION_LABELS
from storepulse.operators.snapshots import drop_tombstones
from storepulse.settings import PURCHASE, VIEW

_PRODUCT, _PRICE = (re.escape(label) for label in RECOMMENDATION_LABELS[:2])
_ADVICE_FORMAT_PATTERN = (
    r"\A"
    + r"\n".join(re.escape(label) + r"[^\n]*+" for label in RECOMMENDATION_LABELS)
    + r"\z"
)


def check_advice_format(recommendations: DataFrame) -> DataFrame:
    """Check each personalized recommendation against the five-line format and extract its product id and price."""
    text = _normalize_advice_text()
    price = F.regexp_extract(text, rf"(?:\A|\n){_PRICE}([0-9]+(?:\.[0-9]+)?)?", 1)
    return _filter_personalized(recommendations).select(
        "log_offset",
        "agent_type",
        F.when(text == "", 0)
        .otherwise(F.regexp_count(text, F.lit(r"\n")) + 1)
        .alias("line_count"),
        text.rlike(_ADVICE_FORMAT_PATTERN).alias("well_formed"),
        _extract_product_id(),
        empty_to_null(price).cast("double").alias("stated_price"),
    )


def audit_guardrails(
    recommendations: DataFrame, user_log: DataFrame, product_log: DataFrame
) -> DataFrame:
    """Validate each personalization event against the user and product profiles as of the time it was logged."""
    events = recommendations.where(F.col("agent_type") == PERSONALIZATION)
    events = events.select("log_offset", "logged_at", "userid", _extract_product_id())
    products = drop_tombstones(product_log).select(
        "log_offset",
        "logged_at",
        "productid",
        "category",
        "stock",
        rules.rounded_effective_price().alias("eff_price"),
    )
    users = drop_tombstones(user_log).select(
        "log_offset",
        "logged_at",
        "userid",
        "active_interest_category",
        "price_sensitivity",
    )
    user, product = F.col("shopper"), F.col("product")
    verdict = (
        F.when(F.col("productid").isNull(), "no_product")
        .when(product.isNull(), "unknown_product")
        .when(user.isNull(), "unknown_user")
        .when(
            ~null_to_false(product["category"] == user["active_interest_category"]),
            "wrong_category",
        )
        .when(~rules.is_available(product["stock"]), "sold_out")
        .when(
            ~rules.in_price_band(
                F.lower(user["price_sensitivity"]), product["eff_price"]
            ),
            "outside_price_band",
        )
        .otherwise("ok")
    )
    enriched_events = as_of(
        as_of(events, products, "productid", "product"), users, "userid", "shopper"
    )
    return enriched_events.select(
        "log_offset", "userid", "productid", verdict.alias("verdict")
    )


def compute_conversion_rates(
    recommendations: DataFrame,
    clicks: DataFrame,
    carts: DataFrame,
    within_ms: int = DAY_MS,
) -> DataFrame:
    """Compute, per agent type, how often shoppers viewed or purchased the recommended product within ``within_ms``."""
    join_keys = ["userid", "productid"]
    recommended_products = _filter_personalized(recommendations).select(
        null_to_unknown("agent_type").alias("agent_type"),
        "userid",
        _extract_product_id(),
        (F.unix_millis("logged_at") + 1).alias("from_ts"),
    )
    conversion_events = {
        "viewed": clicks.where(F.col("event_type") == VIEW),
        "purchased": carts.where(F.col("action") == PURCHASE),
    }
    outcomes = recommended_products.where(filled(*join_keys))
    for name, events in conversion_events.items():
        outcomes = flag_followed_within(
            outcomes, events, join_keys, F.col("from_ts"), within_ms, name
        )
    totals = outcomes.groupBy("agent_type").agg(
        F.count("*").alias("recommended"),
        *[F.count_if(name).alias(name) for name in conversion_events],
    )
    return totals.withColumn("purchase_rate", F.col("purchased") / F.col("recommended"))


def _filter_personalized(recommendations: DataFrame) -> DataFrame:
    return recommendations.where(~F.col("agent_type").eqNullSafe(MERCHANDISING))


def _normalize_advice_text() -> Column:
    """Strip carriage returns and trailing newlines from the recommendation text."""
    return F.rtrim(F.replace(null_to_empty("recommendation"), F.lit("\r")), F.lit("\n"))


def _extract_product_id() -> Column:
    """Extract the product id from the parentheses at the end of the first product line."""
    line = F.regexp_extract(
        _normalize_advice_text(), rf"(?:\A|\n){_PRODUCT}([^\n]*)", 1
    )
    return empty_to_null(F.regexp_extract(line, r"\(([^()]++)\)\z", 1)).alias(
        "productid"
    )
