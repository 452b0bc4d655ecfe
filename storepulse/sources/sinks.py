"""Parquet tables with atomic, idempotent writes, so a job can be killed and rerun without duplicating or losing rows.

Every write goes to a hidden staging folder and is then renamed into place, so readers never see partial output.
Committed data is never overwritten or deleted. Like a streaming checkpoint, a table requires a file system with
atomic folder renames and a single writer per part name.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.functions.conditions import any_of
from storepulse.operators.snapshots import get_latest_per_key
from storepulse.sources import schemas
from storepulse.sources.folders import Folder
from storepulse.sources.tables import stream_files
from storepulse.workspace import register_scope_cleanup

logger = logging.getLogger(__name__)

# A log offset stores the row number in this many low bits and the part number in the high bits.
_PART_BITS = 35
# Keyed rows are sorted by key and written in small pages, so predicate pushdown can skip pages for up to this many keys.
_MAX_PUSHDOWN_KEYS = 256
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": "16384",
}


def make_timestamped_part_name() -> str:
    """Return a unique part name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def with_log_position(df: DataFrame, part_number: int) -> DataFrame:
    """Add ``log_offset`` and ``logged_at`` to a log part. Offsets are unique and greater than those of earlier parts."""
    partition_id = F.spark_partition_id().cast("long")
    row_in_partition = F.monotonically_increasing_id() - F.shiftleft(partition_id, 33)
    offset = (
        (part_number << _PART_BITS)
        + row_in_partition * df.rdd.getNumPartitions()
        + partition_id
    )
    return df.withColumns({"log_offset": offset, "logged_at": F.current_timestamp()})


def _commit(
    df: DataFrame,
    table_dir: Folder,
    name: str,
    keys: Sequence[str] = (),
    keep_empty: bool = True,
) -> bool:
    if not re.fullmatch(r"(part=)?[\w.-]+", name, re.ASCII):
        raise ValueError(
            f"a part name may hold only letters, digits, '_', '.' and '-': {name!r}"
        )
    target_dir = table_dir / name
    if target_dir.exists():
        logger.info("kept %s from an earlier attempt", target_dir.path)
        return False
    staging_dir = table_dir / f"_staging/{uuid.uuid4().hex}"
    writer = (
        df.sortWithinPartitions(*keys).write.options(**_SMALL_PAGE_OPTIONS)
        if keys
        else df.write
    )
    writer.parquet(staging_dir.path)
    if (
        not keep_empty
        and df.sparkSession.read.schema(df.schema).parquet(staging_dir.path).isEmpty()
    ):
        register_scope_cleanup(staging_dir.path)
        return True
    staging_dir.publish_as(target_dir)
    logger.info("wrote %s", target_dir.path)
    return True


def _read_parts(
    table_dir: Folder, names: Sequence[str], schema: StructType | None
) -> DataFrame:
    spark = table_dir.spark
    if not names:
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {table_dir.path}")
        return spark.range(0).select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{table_dir.path}/{name}" for name in names])


class AppendTable:
    """An append-only table of named parts, each written at most once, stored as a plain partitioned Parquet folder."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self._exists = False

    def append(self, df: DataFrame, part: str) -> bool:
        """Append ``df`` as ``part``. If the part already exists, return False without evaluating ``df``."""
        self.schema = df.schema
        return _commit(df, self.folder, f"part={part}")

    def append_if_any(self, df: DataFrame, part: str) -> bool:
        """Append a micro-batch like ``append``, but skip empty batches once the table exists."""
        self.schema = df.schema
        self._exists = self._exists or bool(self.parts())
        return _commit(df, self.folder, f"part={part}", keep_empty=not self._exists)

    def claim_number(self) -> int:
        """Reserve a sequence number for ordering parts, greater than any previously reserved by any writer."""
        claims_dir = self.folder / "_numbers"
        return next(
            number
            for number in count(len(claims_dir.names()))
            if (claims_dir / f"_{number}").claim()
        )

    def has(self, part: str) -> bool:
        """Return whether ``part`` has been committed."""
        return (self.folder / f"part={part}").exists()

    def parts(self) -> list[str]:
        """Return the names of the committed parts."""
        return [
            name.removeprefix("part=")
            for name in self.folder.names()
            if name.startswith("part=")
        ]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the given ``parts``, or the whole table by default."""
        return _read_parts(
            self.folder,
            [f"part={part}" for part in (self.parts() if parts is None else parts)],
            self.schema,
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream that picks up each part once it is committed."""
        self.folder.create()
        return stream_files(self.folder, self.schema)


class KeyedTable:
    """A versioned, merge-on-read table with one row per key that supports full replacement and upserts.

    An upsert writes only the changed rows as a delta; reads merge the deltas over the latest full snapshot. After
    ``compact_after`` upserts, the deltas are compacted into one, or into a new snapshot once they reach half its size.
    This bounds the cost of a read. Versions before the latest snapshot are no longer read and may be expired from storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | None = None,
        compact_after: int = 32,
    ):
        self.folder = Folder(spark, path)
        self.keys = list(keys)
        self.schema = schema
        self.compact_after = compact_after

    def is_empty(self) -> bool:
        """Return True if no version has been written yet."""
        return not self._live()

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new full snapshot and return it as read back from storage."""
        self.schema = df.schema
        name = f"v{self._next_version():012d}-full"
        _commit(df, self.folder, name, self.keys)
        return _read_parts(self.folder, [name], self.schema)

    def upsert(self, df: DataFrame, version: int, suffix: str = "") -> bool:
        """Upsert ``df``, which must have one row per key, replacing all columns of matching rows.

        Streaming queries pass their batch ID as ``version``. Returns False if that version was already written.
        """
        self.schema = df.schema
        changes_df = df.withColumn("_version", F.lit(version).cast("long"))
        written = _commit(
            changes_df, self.folder, f"v{version:012d}-changes{suffix}", self.keys
        )
        base, *deltas = self._live(version + 1)
        if len(deltas) >= self.compact_after:
            needs_snapshot = (
                2 * sum((self.folder / name).size() for name in deltas)
                >= (self.folder / base).size()
            )
            compacted_df, kind = (
                (self.read(before=version + 1), "full")
                if needs_snapshot
                else (self._merge(deltas), "merged")
            )
            _commit(compacted_df, self.folder, f"v{version:012d}-{kind}", self.keys)
        return written

    def upsert_once(self, df: DataFrame, run_key: str) -> int:
        """Upsert ``df`` as the next version, using ``run_key`` as an idempotency key, and return that run's version."""
        existing_versions = [
            _number(name)
            for name in self._names()
            if name.endswith(f"-changes-{run_key}")
        ]
        version = existing_versions[0] if existing_versions else self._next_version()
        self.upsert(df, version, f"-{run_key}")
        return version

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        names = [
            name
            for name in self._names()
            if name.startswith(f"v{version:012d}-changes")
        ]
        return _read_parts(self.folder, names, self.schema).drop("_version")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state just prior to version ``before``."""
        live_names = self._live(before)
        return (
            self._merge(live_names)
            if len(live_names) > 1
            else _read_parts(self.folder, live_names, self.schema)
        ).drop("_version")

    def matching(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` whose keys appear in ``lookup_df``. Small key sets are pushed down to the scan."""
        df = self.read(before)
        keys_df = lookup_df.select(*self.keys).distinct()
        if not self._live(before):
            return df
        key_rows = keys_df.take(_MAX_PUSHDOWN_KEYS + 1)
        if len(key_rows) <= _MAX_PUSHDOWN_KEYS:
            df = df.where(
                any_of(
                    [
                        F.col(self.keys[0]) == value
                        for value in {row[0] for row in key_rows}
                    ]
                )
            )
        return df.join(keys_df, self.keys, "left_semi").select(*df.columns)

    def _merge(self, names: Sequence[str]) -> DataFrame:
        data_schema = (
            self.schema
            or _read_parts(self.folder, names[-1:], None).drop("_version").schema
        )
        # Full snapshots have no _version column; default it to -1 so that any delta takes precedence.
        df = _read_parts(
            self.folder, names, schemas.struct(data_schema, _version=schemas.LONG)
        ).fillna({"_version": -1})
        return get_latest_per_key(df, self.keys, "_version").select(*df.columns)

    def _names(self) -> list[str]:
        return [name for name in self.folder.names() if re.match(r"v\d{12}-", name)]

    def _live(self, before: int | None = None) -> list[str]:
        """Return the folder names of the latest snapshot, the latest compacted delta after it, and any later deltas."""

        def slice_from_latest(kind: str, names: list[str]) -> list[str]:
            indices = [
                index
                for index, name in enumerate(names)
                if name == f"v{_number(name):012d}-{kind}"
            ]
            return names[max(indices, default=0) :]

        live_names = slice_from_latest(
            "full",
            [
                name
                for name in self._names()
                if before is None or _number(name) < before
            ],
        )
        return live_names[:1] + slice_from_latest("merged", live_names[1:])

    def _next_version(self) -> int:
        return max(map(_number, self._names()), default=-1) + 1


def _number(version_name: str) -> int:
    return int(version_name[1:].split("-")[0])
