"""Jobs and reports for user and product profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import intent, orders, profiles, requests
from storepulse.operators.snapshots import get_current_profiles
from storepulse.sources.sinks import KeyedTable
from storepulse.sources.tables import get_input_version, read_table, read_tables
from storepulse.workspace import resolve_output_folder

_USER_INPUT_TABLES = ("clickstream", "cart_updates")
_PRODUCT_INPUT_TABLES = ("inventory", "cart_updates", "product_metadata")


def current_users(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest stored profile for each user."""
    return get_current_profiles(read_table(spark, source, "user_profile_log"), "userid")


def current_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest stored profile for each product."""
    return get_current_profiles(
        read_table(spark, source, "product_profile_log"), "productid"
    )


def live_user_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the ``user_profiles`` table with each user's latest intent, lifetime orders and price sensitivity."""
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output)}/user_profiles", ["userid"]
    )
    return table.replace(_compute_user_profiles(spark, source))


def live_product_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the ``product_profiles`` table with each product's latest offer, lifetime demand and latest rating."""
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output)}/product_profiles", ["productid"]
    )
    return table.replace(_compute_product_profiles(spark, source))


def user_profile_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert recomputed user profiles into ``user_profile_store``, seeding it from the changelog if empty."""
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output)}/user_profile_store", ["userid"]
    )
    updates_df = _compute_user_profiles(spark, source).drop("window_end")
    return _upsert_once(
        table,
        current_users(spark, source),
        updates_df,
        get_input_version(spark, source, *_USER_INPUT_TABLES),
    )


def product_profile_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert recomputed product profiles into ``product_profile_store``, seeding it from the changelog if empty."""
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/product_profile_store",
        ["productid"],
    )
    updates_df = _compute_product_profiles(spark, source)
    return _upsert_once(
        table,
        current_products(spark, source),
        updates_df,
        get_input_version(spark, source, *_PRODUCT_INPUT_TABLES),
    )


def product_profile_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the ``product_profile_history`` table with every profile version and its validity interval."""
    history_df = profiles.product_profile_history(
        *read_tables(spark, source, *_PRODUCT_INPUT_TABLES)
    )
    return KeyedTable(
        spark, f"{resolve_output_folder(spark, output)}/product_profile_history"
    ).replace(history_df)


def user_profile_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return the full user profile history, with one row per user and sliding window with activity."""
    return profiles.build_windowed_user_profiles(
        *read_tables(spark, source, "clickstream", "cart_updates")
    )


def user_pageviews(spark: SparkSession, source: str) -> DataFrame:
    """Count product views per user and sliding window."""
    return intent.count_user_pageviews(read_table(spark, source, "clickstream"))


def user_intent_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count searches and cart adds per user and sliding window."""
    return intent.compute_user_intent_totals(read_table(spark, source, "clickstream"))


def user_category_interest(spark: SparkSession, source: str) -> DataFrame:
    """Count events per user, category and sliding window."""
    return intent.count_user_category_events(read_table(spark, source, "clickstream"))


def ranked_category_interest(spark: SparkSession, source: str) -> DataFrame:
    """Rank each user's categories of interest within each sliding window."""
    return intent.rank_category_interest(read_table(spark, source, "clickstream"))


def user_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return lifetime order counts, mean price and price sensitivity per buyer, including those with no clicks."""
    return orders.user_orders(read_table(spark, source, "cart_updates"))


def product_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return lifetime order count and demand score per ordered product, including those with no inventory record."""
    return orders.aggregate_product_orders(read_table(spark, source, "cart_updates"))


def lookup_users(spark: SparkSession, source: str) -> DataFrame:
    """Look up the latest profile for each user profile request, flagging unmatched requests as misses."""
    requests_df = requests.extract_tool_calls(
        read_table(spark, source, "tool_calls"), "user_profile", "userid"
    )
    return requests.lookup_profiles(requests_df, current_users(spark, source), "userid")


def lookup_products(spark: SparkSession, source: str) -> DataFrame:
    """Look up the latest profile for each product profile request, flagging unmatched requests as misses."""
    requests_df = requests.extract_tool_calls(
        read_table(spark, source, "tool_calls"), "product_profile", "productid"
    )
    return requests.lookup_profiles(
        requests_df, current_products(spark, source), "productid"
    )


def active_users(spark: SparkSession, source: str) -> DataFrame:
    """Return the first ten users with orders, along with the total count of users with orders."""
    return requests.active_users(current_users(spark, source))


def profile_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the users and products that are present in some input tables but missing from others."""
    input_dfs = read_tables(
        spark, source, "clickstream", "cart_updates", "inventory", "product_metadata"
    )
    return profiles.profile_coverage(*input_dfs)


def _compute_user_profiles(spark: SparkSession, source: str) -> DataFrame:
    return profiles.live_user_profile(*read_tables(spark, source, *_USER_INPUT_TABLES))


def _compute_product_profiles(spark: SparkSession, source: str) -> DataFrame:
    return profiles.live_product_profile(
        *read_tables(spark, source, *_PRODUCT_INPUT_TABLES)
    )


def _upsert_once(
    table: KeyedTable, initial_df: DataFrame, updates_df: DataFrame, run_key: str
) -> DataFrame:
    """Upsert idempotently per ``run_key``; a rerun on the same inputs is a no-op and reports the same outcome."""
    if table.is_empty():
        table.replace(initial_df)
    version = table.upsert_once(updates_df, run_key)
    before_df = table.read(before=version)
    after_df = table.read(before=version + 1)
    return profiles.with_upsert_outcome(
        after_df, before_df, table.changes(version), table.keys[0]
    )
