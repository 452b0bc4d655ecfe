"""Readers for the input tables. Each table is a file or folder named ``NAME.parquet`` in the source folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storepulse.sources import kafka
from storepulse.sources.folders import Folder
from storepulse.sources.schemas import TABLE_SCHEMAS, TOPIC_SCHEMAS


def table_path(source: str, table: str) -> str:
    """Return the path of ``table`` in the source folder."""
    return f"{source.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table with its declared schema. ``topic_log`` can also be read from ``kafka://BROKERS``."""
    if table == "topic_log" and kafka.is_kafka(source):
        return kafka.read_topics(spark, source, TOPIC_SCHEMAS, streaming=False)
    return (
        spark.read.schema(TABLE_SCHEMAS[table])
        .parquet(table_path(source, table))
        .select(*TABLE_SCHEMAS[table].names)
    )


def read_tables(spark: SparkSession, source: str, *tables: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, source, table) for table in tables]


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, starting with the existing files and then picking up new ones.

    Without ``files_per_batch``, all existing files go into the first micro-batch, so none of their rows count as late data.
    """
    return stream_files(
        Folder(spark, table_path(source, table)), TABLE_SCHEMAS[table], files_per_batch
    )


def stream_files(
    location: Folder, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Read a single Parquet file or a folder of Parquet files as a stream."""
    reader = location.spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if location.is_file():
        # The file source only accepts folders and glob patterns, so match a single file with a glob.
        parent, name = location.path.rsplit("/", 1)
        return reader.parquet(f"{parent}/{{{name}}}")
    is_partitioned = any(
        name.split("=")[0] in schema.names for name in location.names()
    )
    return (
        reader.option("recursiveFileLookup", not is_partitioned)
        .parquet(location.path)
        .select(*schema.names)
    )


def get_input_version(spark: SparkSession, source: str, *tables: str) -> str:
    """Return a fingerprint of the current state of ``tables``. A run with the same fingerprint as an earlier one is a retry."""
    paths = [table_path(source, table) for table in sorted(tables)]
    manifest = "\n".join(f"{path} {Folder(spark, path).stamp()}" for path in paths)
    return hashlib.sha256(manifest.encode()).hexdigest()[:16]
