"""Append-only log of recommendation events, with exactly-once writes for every publisher."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storepulse.operators.events import to_run_events, decode_events, encode_events
from storepulse.sources import schemas
from storepulse.sources.folders import Folder
from storepulse.sources.sinks import AppendTable, with_log_position
from storepulse.sources.tables import table_path
from storepulse.workspace import materialize

_MESSAGE_SCHEMA = schemas.struct(
    schemas.LOG_POSITION, schemas.KEYED_MESSAGE, call_id=schemas.LONG
)
_SUBMITTED_PREFIX = "submitted-"


class RecommendationLog:
    """Manages an output folder's ``recommendations`` table and the ``decisions`` tables its events derive from."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.messages = AppendTable(
            spark, table_path(output, "recommendations"), _MESSAGE_SCHEMA
        )

    def publish(
        self, agent_type: str, run_key: str, build_decisions: Callable[[], DataFrame]
    ) -> DataFrame:
        """Publish one run's recommendations and return them with event metadata.

        ``build_decisions`` returns rows with ``userid``, ``recommendation`` and any extra columns to store. The rows
        are persisted first, and the messages are built from the persisted rows. A retry with the same ``run_key``
        skips completed steps, so it neither changes the decisions nor publishes duplicates.
        """
        decisions_table = self.decisions(agent_type)
        if not decisions_table.has(run_key):
            decisions_table.append(
                to_run_events(build_decisions(), agent_type, run_key), run_key
            )
        events_df = decisions_table.read([run_key])
        self.append(events_df, f"{agent_type}-{run_key}")
        return events_df

    def append(self, events_df: DataFrame, part_name: str) -> None:
        """Append persisted events to the log, unless a part named ``part_name`` already exists."""
        if not self.messages.has(part_name):
            self.messages.append(
                with_log_position(
                    encode_events(events_df), self.messages.claim_number()
                ),
                part_name,
            )

    @contextmanager
    def run(self, job: str, run_key: str | None, input_version: str) -> Iterator[str]:
        """Yield the idempotency key for a job run. An explicit ``run_key`` is yielded as is and not tracked.

        Without a ``run_key``, start and finish markers are written so that an interrupted run is resumed, even if
        new input has arrived since. If there is no run to resume, the key is ``input_version``, so a rerun on
        unchanged inputs also counts as a retry.
        """
        if run_key:
            yield run_key
            return
        runs_dir = Folder(self.spark, f"{self.output}/_runs/{job}")
        started_dir = runs_dir / "started"
        finished_dir = runs_dir / "finished"
        key = min(
            set(started_dir.names()) - set(finished_dir.names()), default=input_version
        )
        (started_dir / key).claim()
        yield key
        (finished_dir / key).claim()

    def submit(self, events_df: DataFrame) -> None:
        """Append client-submitted events, deduplicating on ``call_id`` against previous submissions."""
        submitted_parts = [
            part for part in self.messages.parts() if part.startswith(_SUBMITTED_PREFIX)
        ]
        if submitted_parts:
            events_df = events_df.join(
                self.messages.read(submitted_parts), "call_id", "left_anti"
            )
        self.append(
            materialize(events_df), f"{_SUBMITTED_PREFIX}{len(submitted_parts):08d}"
        )

    def decisions(
        self, agent_type: str, schema: StructType | None = None
    ) -> AppendTable:
        """Return a publisher's decisions table (one part per run), limited to the columns in ``schema`` if given."""
        return AppendTable(self.spark, f"{self.output}/decisions/{agent_type}", schema)

    def read(self) -> DataFrame:
        """Read and decode all events in the log."""
        return decode_events(self.messages.read())
