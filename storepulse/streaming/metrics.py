"""Streaming job that samples the summary gauges."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.nulls import filled, null_to_unknown
from storepulse.operators import metrics
from storepulse.operators.frames import union_by_name
from storepulse.operators.snapshots import drop_tombstones
from storepulse.settings import METRIC_INTERVAL_SECONDS
from storepulse.sources import schemas
from storepulse.sources.sinks import AppendTable
from storepulse.streaming.runner import Pace, StreamJob, batch_part_name
from storepulse.streaming.stores import SnapshotStore
from storepulse.workspace import cached, run_concurrently

_SAMPLE_SCHEMA = schemas.struct(
    metric=schemas.TEXT,
    label=schemas.TEXT,
    value=schemas.DOUBLE,
    sampled_at=schemas.INSTANT,
)
_USER_FIELDS = (
    "userid",
    "log_offset",
    "price_sensitivity",
    "active_interest_category",
    "avg_order_price",
)
_PRODUCT_FIELDS = (
    "productid",
    "log_offset",
    "stock_trend",
    "on_sale",
    "price",
    "sale_price",
)


def stream_metric_samples(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Append a sample of the ten summary gauges to ``metric_samples``, by default every 15 seconds.

    The gauges are computed from a small table of running totals. Each batch adds its new profiles and retracts the
    ones they replace, so a label with no remaining profiles has no row. Returns the latest sample.
    """
    with StreamJob(spark, source, output, pace, METRIC_INTERVAL_SECONDS) as job:
        samples_table = AppendTable(spark, job.path("metric_samples"), _SAMPLE_SCHEMA)
        totals_table = AppendTable(spark, job.path("_state/metric_totals"))
        user_store, product_store = (
            SnapshotStore(
                job,
                f"metric_{table}",
                fields[0],
                drop_tombstones(job.read(table)).select(*fields),
            )
            for table, fields in (
                ("user_profile_log", _USER_FIELDS),
                ("product_profile_log", _PRODUCT_FIELDS),
            )
        )
        published_df = job.read("recommendations").select(
            null_to_unknown("agent_type").alias("agent_type")
        )
        # Spark only triggers a batch on new input. The rate source always emits a row, so sampling continues while idle.
        heartbeat_df = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

        def update_totals(batch_df: DataFrame, batch_id: int) -> DataFrame:
            run_concurrently(
                spark,
                partial(user_store.update, batch_df, batch_id),
                partial(product_store.update, batch_df, batch_id),
            )
            previous_totals = [
                totals_table.read([part]) for part in totals_table.parts()[-1:]
            ]
            deltas = (
                user_store.differences(batch_id),
                product_store.differences(batch_id),
                batch_df.where(filled("agent_type")),
            )
            return metrics.compute_gauge_totals(*deltas, *previous_totals)

        def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
            part = batch_part_name(batch_id)
            with cached(batch_df.where(F.col("timestamp").isNull())) as updates_df:
                if not totals_table.has(part) and not (
                    batch_id and updates_df.isEmpty()
                ):
                    totals_table.append(update_totals(updates_df, batch_id), part)
            gauges_df = metrics.compute_summary_gauges(
                totals_table.read(totals_table.parts()[-1:])
            )
            return samples_table.append(
                gauges_df.withColumn("sampled_at", F.current_timestamp()), part
            )

        job.run(
            "metric_samples",
            union_by_name(
                user_store.feed, product_store.feed, published_df, heartbeat_df
            ),
            "append",
            write_batch,
        )
    return samples_table.read(samples_table.parts()[-1:])
