"""Table-backed state for streaming jobs, so that a batch reads and writes only the affected keys.

Updates are idempotent: each is stored under its batch ID, so a replayed batch does not apply it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.nulls import filled, null_to_false
from storepulse.operators.frames import union_by_name
from storepulse.operators.ordered import top_k_per_group
from storepulse.operators.snapshots import get_latest_per_key
from storepulse.sources.sinks import AppendTable, KeyedTable
from storepulse.streaming.runner import StreamJob, batch_part_name
from storepulse.workspace import materialize

RESERVE = 64


class SnapshotStore:
    """Maintains the row with the highest ``log_offset`` for each ``key`` in a stream, regardless of arrival order."""

    def __init__(self, job: StreamJob, name: str, key: str, versions_df: DataFrame):
        self.key = key
        self.table = KeyedTable(
            job.spark, job.path(f"_state/{name}"), [key], versions_df.schema
        )
        # Pack each row into a struct so that multiple changelogs can be unioned into one query.
        self.feed = versions_df.select(F.struct("*").alias(name))
        self._name = name

    def versions(self, batch_df: DataFrame) -> DataFrame:
        """Unpack the rows of a batch that came from this store's ``feed``."""
        return batch_df.where(filled(self._name)).select(f"{self._name}.*")

    def update(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Upsert a batch and return whether it had rows for this store. ``table.changes`` then has the applied rows."""
        versions_df = self.versions(batch_df)
        if versions_df.isEmpty():
            return False
        stored_offsets_df = self.table.matching(versions_df, before=batch_id).select(
            self.key, F.col("log_offset").alias("stored")
        )
        latest_df = get_latest_per_key(versions_df, [self.key]).join(
            stored_offsets_df, self.key, "left"
        )
        upserts_df = latest_df.where(
            ~null_to_false(F.col("log_offset") <= F.col("stored"))
        )
        self.table.upsert(upserts_df.select(*versions_df.columns), batch_id)
        return True

    def differences(self, batch_id: int) -> DataFrame:
        """Return a batch's deltas: upserted rows with ``sign`` 1, and the rows they replaced with ``sign`` -1."""
        changes_df = self.table.changes(batch_id)
        replaced_df = self.table.matching(changes_df, before=batch_id)
        return union_by_name(
            changes_df.withColumn("sign", F.lit(1)),
            replaced_df.withColumn("sign", F.lit(-1)),
        )


class TopKStore:
    """Maintains the top ``k`` rows per group, by ``order``, of the candidates ``candidates_fn`` derives from a snapshot.

    Each group's shortlist holds the top ``k``, up to ``RESERVE`` extra rows, and a cutoff marker (``is_floor``): a
    copy of the first excluded row. Every row ranked above the cutoff is on the shortlist, so a batch only needs to
    merge in its own changes. The snapshot is rescanned only when fewer than ``k`` rows remain above a cutoff.
    """

    def __init__(
        self,
        snapshot: SnapshotStore,
        keys: Sequence[str],
        order: Sequence[Column],
        k: int,
        candidates_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._snapshot = snapshot
        self._keys = keys
        self._order = order
        self._k = k
        self._contenders = candidates_fn
        self._lists = AppendTable(
            snapshot.table.folder.spark, f"{snapshot.table.folder.path}_leaders"
        )

    def update(self, batch_id: int) -> None:
        """Update the shortlists with the snapshot changes from batch ``batch_id``."""
        if self._lists.has(batch_part_name(batch_id)):
            return
        table = self._snapshot.table
        previous_parts = self._lists.parts()[-1:]
        shortlist_df = None
        if previous_parts:
            changes_df = table.changes(batch_id)
            previous_df = self._lists.read(previous_parts).drop("rank")
            unchanged_df = previous_df.where(~F.col("is_floor")).join(
                changes_df, self._snapshot.key, "left_anti"
            )
            shortlist_df = materialize(
                self._shortlist(changes_df, unchanged_df, previous_df.where("is_floor"))
            )
        if (
            shortlist_df is None
            or not shortlist_df.where(
                F.col("is_floor") & (F.col("rank") <= self._k)
            ).isEmpty()
        ):
            shortlist_df = self._shortlist(table.read(before=batch_id + 1))
        self._lists.append(shortlist_df, batch_part_name(batch_id))

    def read(self) -> DataFrame:
        """Return the current top ``k`` rows of each group."""
        latest_parts = self._lists.parts()[-1:]
        if not latest_parts:
            return self._contenders(self._snapshot.table.read())
        return (
            self._lists.read(latest_parts)
            .where(F.col("rank") <= self._k)
            .drop("rank", "is_floor")
        )

    def _shortlist(self, new_df: DataFrame, *retained_dfs: DataFrame) -> DataFrame:
        candidates_df = union_by_name(
            self._contenders(new_df).withColumn("is_floor", F.lit(False)), *retained_dfs
        )
        capacity = self._k + RESERVE
        ranked_df = top_k_per_group(
            candidates_df, self._keys, [*self._order, F.desc("is_floor")], capacity + 1
        )
        rank = F.col("rank")
        is_cutoff = F.col("is_floor") | (rank > capacity)
        cutoff_rank = F.min(F.when(is_cutoff, rank)).over(
            Window.partitionBy(*self._keys)
        )
        flagged_df = ranked_df.withColumns(
            {"is_floor": is_cutoff, "is_behind": null_to_false(rank > cutoff_rank)}
        )
        return flagged_df.where(~F.col("is_behind")).drop("is_behind")
