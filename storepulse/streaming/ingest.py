"""Streaming jobs that validate and deduplicate raw messages into clean event tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_false, null_to_zero
from storepulse.operators import messages
from storepulse.operators.frames import create_literal_df, union_by_name
from storepulse.operators.joins import lookup
from storepulse.sources import kafka, schemas
from storepulse.sources.sinks import AppendTable
from storepulse.sources.tables import read_table, table_path
from storepulse.streaming.firsts import keep_firsts, mark_first_occurrences
from storepulse.streaming.runner import Pace, StreamJob, batch_part_name
from storepulse.workspace import cached, run_concurrently

BatchFilter = Callable[[DataFrame], DataFrame]

_LEDGER_SCHEMA = schemas.struct(
    topic=schemas.TEXT, status=schemas.TEXT, count=schemas.LONG
)
_STATUSES = (messages.SKIPPED, messages.ACCEPTED, messages.QUARANTINED)


def topic_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
    new_only: bool = False,
) -> DataFrame:
    """Route raw messages to four typed tables and a quarantine table, and return message counts by topic and status.

    ``source`` is a folder containing the ``topic_log`` table, or ``kafka://BROKERS``. With ``new_only``, messages that
    already exist when the job first starts are skipped. The typed tables are named after the input tables and, like them,
    have a ``log_offset`` that is unique across partitions, so ``output`` can be the ``source`` of the other jobs.
    """
    with StreamJob(spark, source, output, pace) as job:
        ledger = AppendTable(spark, job.path("ingest_ledger"), _LEDGER_SCHEMA)
        log_df, batch_filter = (
            _read_broker_stream(job, new_only)
            if kafka.is_kafka(source)
            else _read_archive_stream(job, new_only)
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
            with cached(batch_filter(batch_df)) as new_df:
                # Force evaluation so the state store is updated even on a replay, when all writes below are skipped.
                new_df.count()
                tasks = [
                    partial(_ingest_topic, job, ledger, new_df, topic, batch_id)
                    for topic in schemas.EVENT_TABLES
                ]
                run_concurrently(spark, *tasks)
            return True

        job.run("topic_ingest", log_df, "update", write_batch)

    ledger_df = union_by_name(
        ledger.read(),
        create_literal_df(
            spark, ["topic"], [[topic] for topic in schemas.EVENT_TABLES]
        ),
    )
    status_counts = [
        null_to_zero(F.sum(F.when(F.col("status") == status, F.col("count")))).alias(
            status
        )
        for status in _STATUSES
    ]
    return ledger_df.groupBy("topic").agg(
        null_to_zero(F.sum("count")).alias("messages"), *status_counts
    )


def stream_click_dedup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Append the first click per event ID to ``unique_clicks``, so that retries do not inflate intent counts."""
    with StreamJob(spark, source, output, pace) as job:
        clicks_df = job.read_in_order("clickstream").drop("logged_at")
        table = AppendTable(spark, job.path("unique_clicks"), clicks_df.schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
            return table.append_if_any(
                keep_firsts(batch_df).select(*clicks_df.columns),
                batch_part_name(batch_id),
            )

        job.run(
            "unique_clicks",
            mark_first_occurrences(clicks_df, "event_id"),
            "update",
            write_batch,
        )
    return table.read()


def _read_broker_stream(
    job: StreamJob, new_only: bool
) -> tuple[DataFrame, BatchFilter]:
    """Return the Kafka message stream and a no-op batch filter, since the broker delivers each offset once."""
    return (
        kafka.read_topics(
            job.spark, job.source, schemas.EVENT_TABLES, new_only=new_only
        ),
        lambda batch_df: batch_df,
    )


def _read_archive_stream(
    job: StreamJob, new_only: bool
) -> tuple[DataFrame, BatchFilter]:
    """Return the archived message stream, which may contain duplicates, and a batch filter that keeps only new messages."""
    log_df = job.read_in_order("topic_log").where(
        F.col("topic").isin(*schemas.EVENT_TABLES)
    )
    start_offsets_table = AppendTable(job.spark, job.path("_checkpoints/ingest_start"))
    if new_only and not job.has_started("topic_ingest"):
        start_offsets_table.append(
            messages.get_end_offsets(read_table(job.spark, job.source, "topic_log")),
            "offsets",
        )

    def filter_new_messages(batch_df: DataFrame) -> DataFrame:
        joined_df = lookup(
            keep_firsts(batch_df),
            start_offsets_table.read(),
            ["topic", "log_partition"],
        )
        return joined_df.where(
            ~null_to_false(F.col("log_offset") < F.col("end_offset"))
        ).drop("end_offset")

    return mark_first_occurrences(log_df, "topic", *messages.LOG_POSITION_COLUMNS), (
        filter_new_messages if start_offsets_table.parts() else keep_firsts
    )


def _ingest_topic(
    job: StreamJob, ledger: AppendTable, log: DataFrame, topic: str, number: int
) -> None:
    event_table = AppendTable(
        job.spark, table_path(job.output, schemas.EVENT_TABLES[topic])
    )
    quarantine_table = AppendTable(job.spark, job.path("ingest_quarantine"))
    part = f"{batch_part_name(number)}-{topic}"
    with cached(messages.validate_messages(log, topic)) as validated_df:
        event_table.append_if_any(
            messages.assign_global_offsets(messages.accepted(validated_df, topic)), part
        )
        quarantine_table.append_if_any(messages.quarantined(validated_df), part)
        ledger.append_if_any(validated_df.groupBy("topic", "status").count(), part)
