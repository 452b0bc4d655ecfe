"""Batch processing of requests from agents and other clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_false
from storepulse.operators.joins import lookup
from storepulse.operators.ordered import top_k_overall


def extract_tool_calls(
    tool_calls: DataFrame, tool: str, *argument_columns: str
) -> DataFrame:
    """Return the deduplicated calls to ``tool``, with ``call_id`` and the given argument columns."""
    return (
        tool_calls.where(F.col("tool") == tool)
        .select("call_id", *argument_columns)
        .distinct()
    )


def lookup_profiles(requests: DataFrame, profiles: DataFrame, key: str) -> DataFrame:
    """Left join requests to profiles on ``key``; ``found`` is false when no profile matches."""
    joined = lookup(requests, profiles.withColumn("found", F.lit(True)), [key])
    profile_columns = [name for name in profiles.columns if name != key]
    return joined.select(
        *requests.columns, null_to_false("found").alias("found"), *profile_columns
    )


def active_users(users: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` users with orders, by ``userid``, with the count of all such users on each row."""
    users_with_orders = users.where(F.col("total_orders") > 0)
    return top_k_overall(users_with_orders, ["userid"], limit).select(
        "rank",
        "userid",
        "total_orders",
        "avg_order_price",
        "price_sensitivity",
        "active_interest_category",
        users_with_orders.agg(F.count("*")).scalar().alias("active_total"),
    )
