"""Streaming jobs that incrementally update user intent, order totals and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.clock import (
    MINUTE_MS,
    minute_of,
    minute_to_timestamp,
    to_watermark_time,
)
from storepulse.functions.nulls import filled
from storepulse.operators import intent, orders, profiles
from storepulse.operators.frames import union_by_name
from storepulse.operators.snapshots import (
    pack_versions,
    get_current_profiles,
    latest_version,
)
from storepulse.settings import INTENT_WINDOW_MINUTES, LATENESS_SECONDS
from storepulse.sources import schemas
from storepulse.sources.sinks import AppendTable, KeyedTable, with_log_position
from storepulse.sources.tables import read_table, table_path
from storepulse.streaming.runner import Pace, StreamJob, batch_part_name

_INTENT_SCHEMA = schemas.struct(
    schemas.struct(userid=schemas.LONG, window_end=schemas.INSTANT), schemas.INTENT
)
_LATEST_INTENT_SCHEMA = schemas.struct(_INTENT_SCHEMA, closed_minute=schemas.LONG)

# Unless limited to a single stateful operator, Spark filters late events using the previous batch's watermark.
_EAGER_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def stream_user_intent(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Append each user's activity counts and top category to ``user_intent``, once per closed window."""
    with StreamJob(spark, source, output, pace) as job:
        table = AppendTable(spark, job.path("user_intent"), _INTENT_SCHEMA)
        _append_closed_windows(job, "user_intent", table, newest_only=False)
    return table.read()


def stream_user_profile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Upsert a user's profile into ``user_profile_log`` whenever one of their windows closes or they place an order.

    Closed windows need append mode and profiles need update mode, so this runs two queries: the first writes each
    user's latest closed window, and the second aggregates that output and the cart stream into per-user state.
    """
    with StreamJob(spark, source, output, pace) as job:
        changelog = start_user_profile_queries(job)
    return get_current_profiles(changelog.read(), "userid")


def stream_product_profile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Upsert a product's profile into ``product_profile_log`` whenever its inventory, orders or metadata change."""
    with StreamJob(spark, source, output, pace) as job:
        changelog = start_product_profile_query(job)
    return get_current_profiles(changelog.read(), "productid")


def stream_order_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Upsert all-time totals per user and per product from the cart stream into ``order_totals``."""
    with StreamJob(spark, source, output, pace) as job:
        totals_df = orders.aggregate_entity_order_totals(job.read("cart_updates"))
        table = KeyedTable(
            spark, job.path("order_totals"), ["entity", "entity_id"], totals_df.schema
        )
        job.run("order_totals", totals_df, "update", table.upsert)
    return table.read()


def start_user_profile_queries(job: StreamJob) -> AppendTable:
    """Start the queries that write ``user_profile_log``, and return that table."""
    latest_intent_table = AppendTable(
        job.spark, job.path("newest_user_intent"), _LATEST_INTENT_SCHEMA
    )
    _append_closed_windows(
        job, "newest_user_intent", latest_intent_table, newest_only=True
    )
    changes_df = build_user_profile_changes(
        latest_intent_table.stream(), job.read("cart_updates")
    )
    return _publish_changes(job, "user_profile_log", changes_df)


def start_product_profile_query(job: StreamJob) -> AppendTable:
    """Start the query that writes ``product_profile_log``, and return that table."""
    changes_df = build_product_profile_changes(
        job.read("inventory"), job.read("cart_updates"), job.read("product_metadata")
    )
    return _publish_changes(job, "product_profile_log", changes_df)


def aggregate_closed_window_activity(clicks_df: DataFrame) -> DataFrame:
    """Count activity per user, ``end_minute`` and category, emitting in append mode when the window closes.

    The watermark tracks the latest click across all partitions, so an idle partition does not hold it back. A late
    click is dropped from closed windows but still counts in open ones. All categories of a window close in the same
    batch.
    """
    window = F.window("event_time", f"{INTENT_WINDOW_MINUTES} minutes", "1 minute")
    shift_minutes = minute_of(F.unix_millis("event_time")) - minute_of(F.col("ts"))
    return (
        intent.filter_attributable_clicks(clicks_df)
        .withColumn("event_time", to_watermark_time(F.col("ts")))
        .withWatermark("event_time", f"{LATENESS_SECONDS} seconds")
        .groupBy(window, shift_minutes.alias("lead"), "userid", "category")
        .agg(*intent.activity_count_aggs())
        .withColumn(
            "end_minute", minute_of(F.unix_millis("window.end")) - F.col("lead")
        )
        .drop("window", "lead")
    )


def build_user_profile_changes(
    closed_intent_df: DataFrame, carts_df: DataFrame
) -> DataFrame:
    """Return the user profiles that change in each batch. Both inputs share one aggregation, so either can update it."""
    updates_df = union_by_name(
        pack_versions(
            closed_intent_df,
            "userid",
            "intent",
            ["window_end", *schemas.INTENT.names],
            order="closed_minute",
        ),
        carts_df.where(filled("userid")).select(
            "userid", "action", "price", F.lit(True).alias("is_order")
        ),
    )
    state_df = updates_df.groupBy("userid").agg(
        latest_version("intent", "closed_minute"), *orders.order_totals("is_order")
    )
    return profiles.to_user_profiles(
        state_df.where(filled("intent")).select("*", "intent.*")
    )


def build_product_profile_changes(
    inventory_df: DataFrame, carts_df: DataFrame, metadata_df: DataFrame
) -> DataFrame:
    """Return the product profiles that change in each batch. Orders and ratings stay in state until inventory arrives."""
    updates_df = union_by_name(
        pack_versions(inventory_df, "productid", "offer", schemas.OFFER.names),
        pack_versions(metadata_df, "productid", "rating", ["avg_rating"]),
        carts_df.select("productid", F.lit(True).alias("is_order")),
    )
    state_df = (
        updates_df.where(filled("productid"))
        .groupBy("productid")
        .agg(
            latest_version("offer"),
            latest_version("rating"),
            F.count("is_order").alias("total_orders"),
        )
    )
    with_inventory_df = state_df.where(filled("offer")).select(
        "productid", "offer.*", "rating.avg_rating", "total_orders"
    )
    return profiles.to_product_profiles(with_inventory_df)


def _publish_changes(
    job: StreamJob, table_name: str, changes_df: DataFrame
) -> AppendTable:
    """Write changed profiles to a keyed changelog that the recommendation and metric jobs can consume.

    A key changes at most once per batch, so the batch ID orders its versions.
    """
    changelog_schema = schemas.struct(
        changes_df.schema, schemas.LOG_POSITION, tombstone=schemas.FLAG
    )
    changelog = AppendTable(
        job.spark, table_path(job.output, table_name), changelog_schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        entries_df = with_log_position(batch_df, batch_id).withColumn(
            "tombstone", F.lit(False)
        )
        return changelog.append_if_any(entries_df, batch_part_name(batch_id))

    job.run(table_name, changes_df, "update", write_batch)
    return changelog


def _append_closed_windows(
    job: StreamJob, query_name: str, table: AppendTable, newest_only: bool
) -> None:
    """Append the intent of each closed window; with ``newest_only``, only each user's latest window per batch.

    Windows already closed when the job first starts are backfilled by a single batch query, since streaming them
    would add each to the state store only to evict it again. The stream starts from the first open window.
    """
    clicks_df = job.read("clickstream")
    historical_df = read_table(job.spark, job.source, "clickstream")
    cutoff_table = AppendTable(job.spark, job.path("_checkpoints/handover"))
    cutoff_table.append(intent.get_last_closed_minute(historical_df), query_name)
    cutoff_minute = cutoff_table.read([query_name]).first()["end_minute"]
    end_minute = F.col("end_minute")
    if cutoff_minute is not None:
        backfill_df = (intent.latest_intent if newest_only else intent.user_intent)(
            historical_df, cutoff_minute
        )
        backfill_df = backfill_df.withColumn(
            "closed_minute", F.lit(cutoff_minute).cast("long")
        )
        table.append(backfill_df.select(*table.schema.names), "backlog")
        clicks_df = clicks_df.where(
            F.col("ts")
            >= max((cutoff_minute + 1 - INTENT_WINDOW_MINUTES) * MINUTE_MS, -(2**63))
        )

    def write_batch(closed_df: DataFrame, batch_id: int) -> bool:
        closed_df = (
            closed_df
            if cutoff_minute is None
            else closed_df.where(end_minute > cutoff_minute)
        )
        if newest_only:
            recency_rank = F.rank().over(
                Window.partitionBy("userid").orderBy(end_minute.desc())
            )
            closed_df = closed_df.withColumn("recency", recency_rank).where(
                F.col("recency") == 1
            )
        intent_df = intent.aggregate_intent(closed_df, ["userid", "end_minute"])
        output_df = intent_df.withColumns(
            {"window_end": minute_to_timestamp(end_minute), "closed_minute": end_minute}
        )
        return table.append_if_any(
            output_df.select(*table.schema.names), batch_part_name(batch_id)
        )

    job.run(
        query_name,
        aggregate_closed_window_activity(clicks_df),
        "append",
        write_batch,
        settings=_EAGER_WATERMARK_CONF,
    )
