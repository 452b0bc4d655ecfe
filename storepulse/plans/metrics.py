"""Jobs and reports on the store's business metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import metrics
from storepulse.plans.profiles import current_products, current_users
from storepulse.sources.sinks import AppendTable, KeyedTable, make_timestamped_part_name
from storepulse.sources.tables import read_table, read_tables
from storepulse.workspace import materialize_all, resolve_output_folder


def metrics_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append one sample of all 14 business gauges to the ``metrics`` table and return that sample."""
    users, products = materialize_all(
        current_users(spark, source).select(*metrics.SAMPLED_USER_FIELDS),
        current_products(spark, source).select(*metrics.SAMPLED_PRODUCT_FIELDS),
    )
    table = _get_metrics_table(spark, resolve_output_folder(spark, output))
    part_name = make_timestamped_part_name()
    table.append(
        metrics.build_metric_sample(
            users, products, read_table(spark, source, "recommendations")
        ),
        part_name,
    )
    return table.read([part_name])


def dashboard_panels(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the ``dashboard_panels`` table from the latest ``metrics`` sample, exporting one if none exists."""
    output = resolve_output_folder(spark, output)
    table = _get_metrics_table(spark, output)
    latest_parts = table.parts()[-1:]
    sample = (
        table.read(latest_parts)
        if latest_parts
        else metrics_export(spark, source, output)
    )
    return KeyedTable(spark, f"{output}/dashboard_panels").replace(
        metrics.dashboard_panels(sample)
    )


def metric_history(spark: SparkSession, source: str) -> DataFrame:
    """Backfill the time series of the seven store-wide gauges from the profile changelogs."""
    return metrics.metric_history(
        *read_tables(spark, source, "user_profile_log", "product_profile_log")
    )


def user_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute the current and valid user counts and their mean spend."""
    return metrics.compute_user_kpis(current_users(spark, source))


def product_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute the current, low-stock and on-sale product counts and the mean effective price."""
    return metrics.compute_product_kpis(current_products(spark, source))


def users_by_price_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Count current users by price sensitivity."""
    return metrics.count_by(current_users(spark, source), "price_sensitivity", "users")


def users_by_active_category(spark: SparkSession, source: str) -> DataFrame:
    """Count current users by active category."""
    return metrics.count_by(
        current_users(spark, source), "active_interest_category", "users"
    )


def recommendations_by_agent(spark: SparkSession, source: str) -> DataFrame:
    """Count published events by agent type."""
    return metrics.count_by(
        read_table(spark, source, "recommendations"), "agent_type", "events"
    )


def recommendations_total(spark: SparkSession, source: str) -> DataFrame:
    """Count published events across all agents."""
    return metrics.sum_event_counts(recommendations_by_agent(spark, source))


def product_gauges(spark: SparkSession, source: str) -> DataFrame:
    """Return the stock and effective price of every current product."""
    return metrics.compute_product_gauges(current_products(spark, source))


def top_priced_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten current products by effective price."""
    return metrics.get_top_priced_products(current_products(spark, source))


def user_context_table(spark: SparkSession, source: str) -> DataFrame:
    """Format each valid user's context as text labels for the dashboard."""
    return metrics.build_user_context_table(current_users(spark, source))


def product_context_table(spark: SparkSession, source: str) -> DataFrame:
    """Format each product's price, stock and demand as text labels for the dashboard."""
    return metrics.build_product_context_table(current_products(spark, source))


def _get_metrics_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/metrics")
