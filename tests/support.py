"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from storepulse.sources.schemas import TABLE_SCHEMAS
from storepulse.sql_checks import load_sql

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
START_MS = int(START.timestamp() * 1000)

# Disable shuffle partition coalescing and automatic broadcast joins to mimic execution on large inputs.
LARGE_INPUT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(seconds: float) -> int:
    """Return the time ``seconds`` after ``START`` in epoch milliseconds."""
    return START_MS + round(seconds * 1000)


def instant(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def to_arrow_table(
    table_name: str, records: Iterable[Mapping], first_offset: int = 0
) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``. Offsets default to record order, data fields to null."""
    indexed_records = enumerate(records, first_offset)
    records_with_defaults = [
        {
            "log_offset": n,
            "logged_at": instant(n),
            "log_partition": 0,
            "tombstone": False,
            **record,
        }
        for n, record in indexed_records
    ]
    return pa.Table.from_pylist(
        records_with_defaults, to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def make_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def write_source_tables(source_dir: Path | str, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``source_dir`` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(source_dir, table_name, tables.get(table_name, []))
    return str(source_dir)


def add_file(
    source_dir: Path | str, table_name: str, records: Iterable[Mapping]
) -> None:
    """Append one Parquet file to a source table, continuing its offsets from the existing row count."""
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    next_offset = sum(pq.read_metadata(path).num_rows for path in table_dir.iterdir())
    pq.write_table(
        to_arrow_table(table_name, records, next_offset),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with doubles rounded to 12 significant digits and timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    selected = table.select(columns or table.column_names)
    normalized_rows = zip(
        *[map(_normalize_value, column.to_pylist()) for column in selected.columns]
    )
    return sorted(
        normalized_rows,
        key=lambda row: [
            (v is None, str(v) if isinstance(v, tuple) else v) for v in row
        ],
    )


def run_sql(source_dir: str | Path, statement: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``source_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            path = Path(source_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, source_dir: str | Path, query_name: str
) -> None:
    expected = run_sql(source_dir, load_sql(query_name))
    assert rows(result, *expected.column_names) == rows(expected)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


def create_isolated_session(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session whose configuration is isolated from sessions used by other threads."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}") + 0.0
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value
