"""Point-in-time queries over a changelog at regular ticks, without materializing a snapshot per tick."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import timestamp_to_tick
from storepulse.functions.nulls import null_to_false
from storepulse.operators.frames import spread, union_by_name
from storepulse.operators.joins import lookup
from storepulse.operators.ordered import (
    running_min,
    running_sum,
    top_k_per_group,
    with_running,
)
from storepulse.operators.snapshots import get_latest_per_key
from storepulse.workspace import materialize


def build_validity_intervals(
    versions: DataFrame, keys: Sequence[str], seconds: int
) -> DataFrame:
    """Return the latest version per key and tick, with its validity interval [tick, until).

    ``until`` is null for a version that is never superseded. An out-of-order version has an ``until`` before its
    own tick: it is never current, but its tick still counts as having received a message.
    """
    with_tick = versions.withColumn(
        "tick", timestamp_to_tick(F.col("logged_at"), seconds)
    ).drop("logged_at")
    latest_df = get_latest_per_key(with_tick, [*keys, "tick"])
    return with_running(
        latest_df,
        keys,
        [F.desc("log_offset")],
        inclusive=False,
        until=running_min(F.col("tick")),
    )


def get_top_k_per_tick(
    versions: DataFrame, key: str, order: Sequence[Column | str], k: int, seconds: int
) -> DataFrame:
    """Return the top ``k`` current versions by ``order`` at every tick that received a message."""
    ticks = versions.select(
        timestamp_to_tick(F.col("logged_at"), seconds).alias("tick")
    ).distinct()
    return leaders_at(
        ticks, build_validity_intervals(versions, [key], seconds), [], order, k
    )


def leaders_at(
    ticks: DataFrame,
    lifetimes: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` versions by ``order`` per group and ``tick``, among those valid at that tick.

    As in a segment tree, each validity interval [tick, until) is split into aligned blocks of 1, 2, 4, ... ticks, at
    most two per level, and the top ``k`` is computed per block. A tick falls in one block per level, so its top ``k``
    comes from those blocks' results. The cost is O(versions * log(ticks)) rather than O(products * ticks).
    """
    min_tick, max_tick = ticks.agg(F.min("tick"), F.max("tick")).first()
    end, num_levels = (
        (0, 1)
        if max_tick is None
        else (max_tick + 1, (max_tick + 1 - min_tick).bit_length())
    )

    level = F.col("level")
    clamped = {
        "tick": F.greatest("tick", F.lit(min_tick)),
        "until": F.least("until", F.lit(end)),
    }
    lifetimes = lifetimes.withColumns(clamped).withColumn(
        "level", F.explode(F.lit(list(range(num_levels))))
    )
    low = -_tick_block_index(-F.col("tick"), level)
    high = _tick_block_index(F.col("until"), level)
    # Emit a boundary block at this level only if it cannot merge with its sibling into a block at the next level.
    unpaired = F.array(F.when(low % 2 != 0, low), F.when(high % 2 != 0, high - 1))
    blocks = (
        lifetimes.where(low < high)
        .withColumn("block", F.explode(unpaired))
        .where(F.col("block").isNotNull())
    )
    block_top_k = top_k_per_group(
        blocks.drop("tick", "until"), [*groups, "level", "block"], order, k
    ).drop("rank")

    tick_blocks = ticks.withColumn("level", F.explode(F.lit(list(range(num_levels)))))
    tick_blocks = tick_blocks.withColumn(
        "block", _tick_block_index(F.col("tick"), level)
    )
    # Force a sort-merge join: the planner ignores the per-level fan-out on both sides and would broadcast one.
    candidates = lookup(
        tick_blocks, block_top_k.hint("merge"), [*groups, "level", "block"], "inner"
    )
    return top_k_per_group(candidates, [*groups, "tick"], order, k).drop(
        "level", "block"
    )


def leaders_at_sparse_ticks(
    ticks: DataFrame,
    lifetimes: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Compute ``leaders_at`` for sparse ticks, such as event timestamps in microseconds.

    Ticks are reindexed consecutively within each group (coordinate compression), so the number of levels depends on
    the tick count rather than the time range. A version valid only between two adjacent ticks produces no blocks.
    """
    lifetimes = materialize(
        lifetimes.withColumn("_version", F.monotonically_increasing_id())
    )
    bounds = lifetimes.select(
        *groups,
        "_version",
        F.posexplode(F.array("tick", "until")).alias("_edge", "tick"),
    )
    timeline = union_by_name(bounds.where(F.col("tick").isNotNull()), ticks)
    is_query = F.col("_edge").isNull()
    tick_index = running_sum(is_query.cast("int"))
    indexed = materialize(
        with_running(
            timeline, groups, ["tick", is_query], inclusive=False, _number=tick_index
        )
    )

    def get_index(bound: int) -> Column:
        return F.max(F.when(F.col("_edge") == bound, F.col("_number")))

    spans = (
        indexed.where(~is_query)
        .groupBy("_version")
        .agg(get_index(0).alias("tick"), get_index(1).alias("until"))
    )
    spans = spans.where(~null_to_false(F.col("until") <= F.col("tick")))
    # Prevent partition coalescing: this join's tasks also explode each version into many blocks and sort them.
    versions = spread(lifetimes.drop("tick", "until"), "_version")
    reindexed = versions.join(spans.hint("merge"), "_version").drop("_version")
    queries = indexed.where(is_query).select(
        *groups, F.col("tick").alias("_asked"), F.col("_number").alias("tick")
    )
    return (
        leaders_at(queries, reindexed, groups, order, k)
        .withColumn("tick", F.col("_asked"))
        .drop("_asked")
    )


def _tick_block_index(tick: Column, level: Column) -> Column:
    return F.call_function("shiftright", tick, level)
