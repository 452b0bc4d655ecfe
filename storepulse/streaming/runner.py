"""Shared runtime for streaming jobs: triggers, checkpoints and idempotent handling of replayed batches."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storepulse.sources.folders import Folder
from storepulse.sources.tables import stream_table
from storepulse.workspace import (
    SHUFFLE_PARTITIONS_KEY,
    default_settings,
    resolve_output_folder,
    scratch_scope,
    get_shuffle_partitions,
)

# Writes one micro-batch under its batch ID, and returns False if a previous attempt already wrote it.
BatchWriter = Callable[[DataFrame, int], bool]

# State grows with users, products and open windows, so it is kept on disk rather than on the heap. These defaults
# apply only to keys that are not set on the session.
DEFAULT_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming job.

    By default the job processes all available input and stops. With ``follow`` it triggers a batch every
    ``interval_seconds`` until it is stopped or ``run_seconds`` have elapsed. ``files_per_batch`` splits a backlog
    into smaller batches, except in jobs whose result depends on row order.
    """

    follow: bool = False
    interval_seconds: float | None = None
    run_seconds: float | None = None
    files_per_batch: int | None = None


class StreamJob:
    """Manages a job's streaming queries. As a context manager, it awaits them on exit and always stops them."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None,
        trigger_config: Pace | None,
        interval_seconds: float = 0,
    ):
        self.spark = spark
        self.source = source
        self.output = resolve_output_folder(spark, output)
        self.pace = trigger_config or Pace()
        self._interval = (
            interval_seconds
            if self.pace.interval_seconds is None
            else self.pace.interval_seconds
        )
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait()
                for query in self._queries:
                    _stop_between_batches(query)
        finally:
            for query in self._queries:
                query.stop()

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self.spark, self.source, table_name, self.pace.files_per_batch
        )

    def read_in_order(self, table_name: str) -> DataFrame:
        """Read an input table as a stream whose batches are in log order, by consuming all available files per batch.

        Offsets are not ordered across the files of one write, so a batch that read only some could skip ahead.
        """
        return stream_table(self.spark, self.source, table_name)

    def path(self, name: str) -> str:
        """Return the path of one of the job's output tables."""
        return f"{self.output}/{name}"

    def has_started(self, name: str) -> bool:
        """Return whether the query ``name`` has a checkpoint to resume from."""
        return Folder(self.spark, self._checkpoint(name)).exists()

    def run(
        self,
        name: str,
        rows: DataFrame,
        mode: str,
        write_fn: BatchWriter,
        settings: Mapping[str, str] | None = None,
        interval_seconds: float | None = None,
    ) -> None:
        """Start a query. Unless ``follow`` is set, block until all available input is processed."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                if not write_fn(batch_df, batch_id):
                    # A replayed batch's output already exists, but the batch must still run to update the state store.
                    batch_df.write.format("noop").mode("append").save()

        interval = self._interval if interval_seconds is None else interval_seconds
        processing_time_trigger = {
            "processingTime": f"{round(interval * 1000)} milliseconds"
        }
        writer = (
            rows.writeStream.outputMode(mode)
            .option("checkpointLocation", self._checkpoint(name))
            .trigger(
                **(
                    processing_time_trigger
                    if self.pace.follow
                    else {"availableNow": True}
                )
            )
            .foreachBatch(write_batch)
        )
        shuffle_conf = {SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark))}
        with default_settings(
            self.spark, {**DEFAULT_STATE_STORE_CONF, **shuffle_conf, **(settings or {})}
        ):
            self._queries.append(writer.start())
        if not self.pace.follow:
            self._queries[-1].awaitTermination()

    def _checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")

    def _wait(self) -> None:
        """Block until any query terminates or ``run_seconds`` have elapsed; raise if a query fails."""
        deadline = time.monotonic() + (self.pace.run_seconds or float("inf"))
        while self._queries and time.monotonic() < deadline:
            if any(query.awaitTermination(1) for query in self._queries):
                return


def batch_part_name(batch_id: int) -> str:
    """Return a micro-batch's part name, zero-padded so that names sort in batch order."""
    return f"batch-{batch_id:012d}"


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop a query gracefully, letting the in-flight batch finish so that its work is not lost."""

    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress["timestamp"] if progress else None

    if query.isActive:
        initial_ts = get_last_progress_timestamp()
        while (
            query.isActive
            and get_last_progress_timestamp() == initial_ts
            and (not initial_ts or query.status["isTriggerActive"])
        ):
            query.awaitTermination(0.02)
        query.stop()
