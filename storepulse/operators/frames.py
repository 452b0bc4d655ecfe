"""General-purpose DataFrame transformation helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.kernels import add_rows, to_matrix
from storepulse.workspace import get_shuffle_partitions


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a fan-out or compute-heavy step.

    Adaptive query execution (AQE) would coalesce the partitions based on that step's input size. An explicit
    partition count prevents this.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str, chunk_size: int = 10_000
) -> DataFrame:
    """Explode each row over the integers in [start, end], distributing long ranges across tasks in chunks."""
    chunk_start = F.col("_run")
    chunks = df.where(start <= end).withColumn(
        "_run", F.explode(F.sequence(start, end, F.lit(chunk_size)))
    )
    values = F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, end))
    return spread(chunks, *chunks.columns).select(
        *df.columns, F.explode(values).alias(output_col)
    )


def sum_matrices(
    df: DataFrame, partial_fn: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]]
) -> np.ndarray:
    """Sum the fixed-size matrices that ``partial_fn`` computes for each partition of a single-column DataFrame.

    Partial matrices are summed row by row on the executors, and only the total is collected to the driver.
    """
    row_schema = "row int, values array<double>"
    partials = df.mapInArrow(
        lambda batches: partial_fn(batch.column(0) for batch in batches), row_schema
    )
    total = (
        partials.repartition("row")
        .mapInArrow(add_rows, row_schema)
        .toArrow()
        .sort_by("row")
    )
    return to_matrix(total["values"]) if len(total) else np.zeros((0, 0))


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literals inside the JVM, so reading it does not start a Python worker."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in zip(columns, row)])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
