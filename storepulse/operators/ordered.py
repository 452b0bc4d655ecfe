"""Ranks and running aggregates that stay parallel regardless of group size.

A window function processes each group in one task, or the whole table if it has no partition keys. Here the rows
are range-partitioned on both the keys and the sort order, which splits a skewed group into even slices. Each slice
computes its local values, which are combined with prefix aggregates of the preceding slices. Only a slice's last
group can continue into the next, so the prefix table has at most one row per shuffle partition and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_zero
from storepulse.workspace import checkpoint_to_shared_folder

# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the high bits.
_ROW_BITS = 33


class Running(NamedTuple):
    """A running aggregate: the input value, the aggregate function, and a function that combines partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Running:
    """Define a running sum, which is 0 before the first value."""
    return Running(
        value,
        F.sum,
        lambda prefix, local: F.coalesce(prefix + local, prefix, local, F.lit(0)),
    )


def running_max(value: Column) -> Running:
    """Define a running maximum, which is null before the first value."""
    return Running(value, F.max, F.greatest)


def running_min(value: Column) -> Running:
    """Define a running minimum, which is null before the first value."""
    return Running(value, F.min, F.least)


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``. Without keys, number the whole table."""
    with_prefix = _slice_with_prefix_aggregates(
        df, keys, order, {name: running_sum(F.lit(1))}, for_window=bool(keys)
    )
    local_rank = F.row_number().over(_slice_window(keys)) if keys else F.col("_row") + 1
    return with_prefix.select(
        *df.columns,
        (null_to_zero(f"_before_{name}") + local_rank).cast("long").alias(name),
    )


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    inclusive: bool,
    **aggregates: Running,
) -> DataFrame:
    """Add running aggregates over each group, sorted by ``order``, including the current row if ``inclusive``."""
    running_window = _slice_window(keys).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    running_cols = [
        spec.combine(
            F.col(f"_before_{name}"), spec.aggregate(spec.value).over(running_window)
        ).alias(name)
        for name, spec in aggregates.items()
    ]
    return _slice_with_prefix_aggregates(
        df, keys, order, aggregates, for_window=True
    ).select(*df.columns, *running_cols)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in the column ``name``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, rank).where(F.col(name) <= k)


def top_k_overall(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows of the table with a ``rank`` column. The single-partition window sees only those rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_slice", *keys).orderBy("_row")


def _slice_with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, Running],
    for_window: bool,
) -> DataFrame:
    """Add ``_slice``, ``_row`` and, as ``_before_<name>``, each aggregate over the group's rows in preceding slices."""
    # Range partition boundaries are sampled, so checkpoint the sorted rows before anything depends on them.
    sorted_df = checkpoint_to_shared_folder(
        df.orderBy(*keys, *order).withColumn("_place", F.monotonically_increasing_id())
    )
    # Counting the slices with an Observation would make the session non-serializable, which breaks MLlib models.
    num_slices = sorted_df.rdd.getNumPartitions()
    row_id = F.col("_place")
    sliced = sorted_df.withColumns(
        {
            "_slice": F.shiftright(row_id, _ROW_BITS).cast("int"),
            "_row": row_id.bitwiseAND((1 << _ROW_BITS) - 1),
        }
    )
    if num_slices <= 1:
        # Adaptive query execution coalesces a small input into one slice, which needs no prefix aggregates.
        return sliced.withColumns(
            {f"_before_{name}": F.lit(None) for name in aggregates}
        )

    join_condition = [
        F.col("_slice") == F.col("_into"),
        *[F.col(key).eqNullSafe(F.col("_first")[key]) for key in keys],
    ]
    partitioned = sliced.repartitionById(num_slices, "_slice") if for_window else sliced
    return partitioned.join(
        F.broadcast(_compute_prefix_aggregates(sliced, keys, aggregates)),
        join_condition,
        "left",
    )


def _compute_prefix_aggregates(
    sliced: DataFrame, keys: Sequence[str], aggregates: dict[str, Running]
) -> DataFrame:
    """Return at most one row per slice, with the aggregates of its ``_first`` group over all preceding slices."""
    prefix_specs = {f"_before_{name}": spec for name, spec in aggregates.items()}
    group_totals = sliced.groupBy("_slice", *keys).agg(
        F.min("_row").alias("_row"),
        *[
            spec.aggregate(spec.value).alias(name)
            for name, spec in prefix_specs.items()
        ],
    )
    # The constant keeps the struct from being empty when there are no keys.
    group_key = F.struct(F.lit(0).alias("_constant"), *keys)
    slice_summary = group_totals.groupBy("_slice").agg(
        F.min_by(group_key, "_row").alias("_first"),
        F.max_by(group_key, "_row").alias("_last"),
        *[F.max_by(name, "_row").alias(name) for name in prefix_specs],
    )
    global_window = Window.orderBy("_slice")
    group_window = Window.partitionBy("_last").orderBy("_slice")
    cumulative = slice_summary.repartition(1).withColumns(
        {
            name: spec.aggregate(F.col(name)).over(group_window)
            for name, spec in prefix_specs.items()
        }
    )
    prefixes = cumulative.select(
        F.col("_slice").alias("_into"),
        "_first",
        *[
            F.lag(name).over(global_window).alias(name)
            for name in ("_last", *prefix_specs)
        ],
    )
    return prefixes.where(F.col("_last") == F.col("_first"))
