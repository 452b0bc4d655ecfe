"""Connected components via distributed union-find.

Every iteration is materialized, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.joins import lookup
from storepulse.operators.kernels import rebatch, compute_local_components
from storepulse.workspace import materialize

# Number of edges a task processes at a time.
LINKS_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` in the ``source``/``target`` edge list to the minimum id in its component, as ``parent``.

    Root nodes (the minimum ids) are omitted. Each task runs union-find over bounded blocks of edges. The resulting
    forests are merged using the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in a number of iterations polylogarithmic in the component size.
    """

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, edges_per_block):
            yield from compute_local_components(block).to_batches()

    parent_edges = edges.select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("parent"),
    )
    while True:
        parent_edges = materialize(parent_edges)
        n_blocks = math.ceil(parent_edges.count() / edges_per_block)
        # Range partitioning colocates each parent's edges while still splitting very large stars to limit skew.
        partitioned = (
            parent_edges.repartitionByRange(n_blocks, "parent", "node")
            if n_blocks > 1
            else parent_edges.coalesce(1)
        )
        parent_edges = materialize(
            partitioned.mapInArrow(run_union_find, parent_edges.schema.toNullable())
        )
        if n_blocks <= 1 or _has_converged(parent_edges):
            return parent_edges
        parent_edges = _small_star(materialize(_large_star(parent_edges))).distinct()


def _get_min_parents(parent_edges: DataFrame) -> DataFrame:
    return parent_edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(parent_edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(parent_edges).withColumnRenamed("node", "parent")
    return lookup(parent_edges, grandparents, ["parent"]).select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(parent_edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup(parent_edges, _get_min_parents(parent_edges), ["node"])
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def _has_converged(parent_edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent and every parent is a root."""
    endpoints = parent_edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("links") > 1)).isEmpty()
