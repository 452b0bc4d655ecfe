"""End-to-end streaming job: events update the profiles, and new profile updates trigger recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.nulls import filled, null_to_zero
from storepulse.operators import events
from storepulse.operators.frames import union_by_name
from storepulse.settings import PROMOTION_INTERVAL_SECONDS
from storepulse.sources.recommendation_log import RecommendationLog
from storepulse.sources.sinks import AppendTable
from storepulse.streaming.catalog import start_promotion_query
from storepulse.streaming.profiles import (
    start_product_profile_query,
    start_user_profile_queries,
)
from storepulse.streaming.runner import Pace, StreamJob
from storepulse.streaming.shoppers import RecommendationTrigger
from storepulse.workspace import resolve_output_folder


def stream_live_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
    promotion_seconds: float = PROMOTION_INTERVAL_SECONDS,
) -> DataFrame:
    """Update user and product profiles from the event streams, recommend on new updates, and republish promotions.

    The profile logs in ``source`` are read-only history from an earlier run. Their profiles stay valid until
    superseded, but do not trigger recommendations. Returns the current ``outcome`` for each known user.
    """
    output = resolve_output_folder(spark, output)
    if output == source.rstrip("/"):
        raise ValueError(
            "the new profile logs would be written into their own history; choose another output"
        )
    if pace and pace.follow:
        # In follow mode the queries run concurrently, so backfill the existing events before starting any of them.
        with StreamJob(spark, source, output, Pace()) as backfill_job:
            start_user_profile_queries(backfill_job)
            start_product_profile_query(backfill_job)

    is_new = F.col("log_offset.is_new")
    with StreamJob(spark, source, output, pace) as job:
        user_log_df = _union_history_and_changelog(
            job, "user_profile_log", start_user_profile_queries(job)
        )
        product_log_df = _union_history_and_changelog(
            job, "product_profile_log", start_product_profile_query(job)
        )
        trigger = RecommendationTrigger(
            job, "live_trigger", user_log_df, product_log_df, is_watched=is_new
        )
        trigger.start()
        # Outside follow mode, the trigger has already processed the same product log, so reuse its snapshot.
        snapshot_df = None if job.pace.follow else trigger.current_products()
        start_promotion_query(
            job, "live_promotions", product_log_df, promotion_seconds, snapshot_df
        )

    published_df = (
        RecommendationLog(spark, output)
        .read()
        .where(F.col("agent_type") == events.PERSONALIZATION)
    )
    outcome = (
        F.when(~is_new, "history_only")
        .when(~filled("trigger_offset"), "waiting")
        .when(~filled("productid"), "no_product")
        .otherwise("published")
    )
    return (
        trigger.users.table.read()
        .join(trigger.served(), "userid", "left")
        .join(published_df.groupBy("userid").count(), "userid", "left")
        .select(
            "userid",
            outcome.alias("outcome"),
            "productid",
            "basis",
            null_to_zero("count").alias("events"),
        )
    )


def _union_history_and_changelog(
    job: StreamJob, table: str, changelog: AppendTable
) -> DataFrame:
    """Union a historical profile log with its changelog stream, rewriting ``log_offset`` so changelog rows sort last."""
    history_df = job.read_in_order(table)
    logs = {False: history_df, True: changelog.stream().select(*history_df.columns)}
    return union_by_name(
        *[
            df.withColumn(
                "log_offset", F.struct(F.lit(is_new).alias("is_new"), "log_offset")
            )
            for is_new, df in logs.items()
        ]
    )
