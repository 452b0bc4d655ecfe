"""Graph jobs over the similar-product links. Every iteration is persisted, so a lost executor costs at most one."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_false, null_to_zero
from storepulse.operators.components import LINKS_PER_BLOCK, connected_components
from storepulse.operators.frames import spread, union_by_name
from storepulse.operators.joins import lookup
from storepulse.operators.kernels import resolve_local_routes, rebatch
from storepulse.operators.snapshots import get_latest_products
from storepulse.workspace import cached, checkpoint_to_shared_folder, materialize

DAMPING_FACTOR = 0.85
PAGERANK_ITERATIONS = 20

# Upper bound on the length of a shortest route. Cyclic routes eventually exceed it and are dropped.
_MAX_ROUTE_LENGTH = 2**31 - 1


def build_link_graph(metadata: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the products with metadata and the distinct ``source`` to ``target`` links among their latest versions."""
    latest_products = materialize(
        get_latest_products(metadata, "similar_products", keep_blank_id=False)
    )
    target = F.explode(F.array_distinct("similar_products")).alias("target")
    candidate_links = latest_products.select(F.col("productid").alias("source"), target)
    valid_targets = latest_products.select(F.col("productid").alias("target"))
    links = candidate_links.where(F.col("source") != F.col("target")).join(
        valid_targets, "target", "left_semi"
    )
    return latest_products.select("productid"), links.select("source", "target")


def find_product_families(
    products: DataFrame, links: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return each product's family (connected component), identified by its lowest product id, and the family size."""
    components = connected_components(links, links_per_block)
    members = products.join(
        components.withColumnRenamed("node", "productid"), "productid", "left"
    )
    members = members.select(
        "productid", F.coalesce("parent", "productid").alias("family_id")
    )
    sizes = components.groupBy(F.col("parent").alias("family_id")).agg(
        (F.count("*") + 1).alias("family_size")
    )
    return (
        lookup(members, sizes, ["family_id"])
        .fillna(1, "family_size")
        .select(*members.columns, "family_size")
    )


def compute_pagerank(
    products: DataFrame, links: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each product's PageRank ``score`` and link counts. Dangling nodes distribute their score uniformly."""
    links = materialize(links)
    endpoints = union_by_name(
        products,
        links.select(F.col("source").alias("productid"), "target"),
        links.select(F.col("target").alias("productid"), "source"),
    )
    nodes = materialize(
        endpoints.groupBy("productid").agg(
            F.count("target").alias("links_out"), F.count("source").alias("links_in")
        )
    )
    node_count, link_count = nodes.agg(F.count("*"), F.sum("links_out")).first()
    weighted_links = links.withColumnRenamed("source", "productid").join(
        nodes.drop("links_in"), "productid"
    )

    # Each score is a uniform base plus the inflow from incoming links. Scores sum to 1, which determines the base.
    base = 1 / max(node_count, 1)
    inflow = products.limit(0).withColumn("inflow", F.lit(0.0))
    # The links stay partitioned and sorted by source, so only the scores are shuffled in each iteration.
    with cached(
        spread(weighted_links, "productid").sortWithinPartitions("productid")
    ) as outgoing_links:
        for _ in range(iterations if link_count else 0):
            contribution = (
                DAMPING_FACTOR * (base + null_to_zero("inflow")) / F.col("links_out")
            )
            by_target = outgoing_links.join(inflow, "productid", "left").groupBy(
                F.col("target").alias("productid")
            )
            inflow = checkpoint_to_shared_folder(
                by_target.agg(F.sum(contribution).alias("inflow"))
            )
            base = inflow.agg((1 - F.sum("inflow")) / node_count).scalar()
    return nodes.join(inflow, "productid", "left").select(
        *nodes.columns, (base + null_to_zero("inflow")).alias("score")
    )


def find_in_stock_substitutes(
    products: DataFrame,
    links: DataFrame,
    inventory: DataFrame,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """For each sold-out product, find the in-stock product the fewest hops away, breaking ties by lowest id."""
    stock_levels = materialize(
        products.join(get_latest_products(inventory, "stock"), "productid")
    )
    in_stock = stock_levels.where(F.col("stock") > 0)
    # A shortest route ends at the first in-stock product, so links from in-stock products are never needed.
    routes = lookup(
        links.join(
            in_stock.withColumnRenamed("productid", "source"), "source", "left_anti"
        ),
        in_stock.withColumnRenamed("productid", "target"),
        ["target"],
    ).withColumn("hops", F.lit(1).cast("long"))

    nearest = _find_nearest_in_stock(routes, links_per_block).withColumnRenamed(
        "source", "productid"
    )
    return (
        stock_levels.where(F.col("stock") == 0)
        .join(nearest, "productid", "left")
        .select(
            "productid",
            F.col("best.target").alias("substitute_id"),
            F.col("best.hops").cast("int").alias("hops"),
            F.col("best.stock").alias("substitute_stock"),
        )
    )


def _find_nearest_in_stock(routes: DataFrame, links_per_block: int) -> DataFrame:
    """Return each source's ``best`` resolved route. A route is resolved if its target has ``stock``, otherwise open.

    Every open route is extended with its target's best route until no source improves. If the target has only one
    open route, or both endpoints have at most two, the route also advances along them (pointer jumping). Self-loops
    are dropped, so any chain converges in a logarithmic number of iterations, whether its links are one-way or two-way.
    """
    is_resolved = F.col("stock").isNotNull()
    route = F.struct("hops", "target", "stock")
    routes = routes.withColumn("is_new", F.lit(True))
    while True:
        routes = _finish_locally(routes, links_per_block)
        state = routes.groupBy("source").agg(
            F.min(F.when(is_resolved, route)).alias("best"),
            F.min(F.when(is_resolved & ~F.col("is_new"), route)).alias("earlier_best"),
            F.count_if(~is_resolved).alias("ways"),
            F.min(F.when(~is_resolved, route)).alias("way"),
            F.max(F.when(~is_resolved, route)).alias("other_way"),
        )
        state = materialize(state)
        if state.where(~F.col("best").eqNullSafe(F.col("earlier_best"))).isEmpty():
            return state.select("source", "best")

        # Prune open routes that are already as long as their source's best route, since they can only get longer.
        source_best = state.select(
            "source",
            F.col("best.hops").alias("to_beat"),
            F.col("ways").alias("own_ways"),
        )
        candidates = (
            routes.where(~is_resolved)
            .join(source_best, "source")
            .where(~null_to_false(F.col("hops") >= F.col("to_beat")))
        )
        with_target_state = lookup(
            candidates, state.withColumnRenamed("source", "target"), ["target"], "inner"
        )
        can_jump = (F.col("ways") <= 1) | (F.greatest("ways", "own_ways") <= 2)
        next_routes = F.when(can_jump, _extend_route("way")).otherwise(route), F.when(
            can_jump, _extend_route("other_way")
        )
        extensions = F.inline(F.array(_extend_route("best"), *next_routes))
        new_routes = with_target_state.select(
            "source", extensions, F.lit(True).alias("is_new")
        )
        best_routes = state.select("source", "best.*", F.lit(False).alias("is_new"))
        routes = union_by_name(best_routes, new_routes).where(
            (F.col("hops") <= _MAX_ROUTE_LENGTH) & (F.col("source") != F.col("target"))
        )


def _extend_route(route_col: str) -> Column:
    """Extend the current route with its target's route in ``route_col``, summing their hops."""
    return F.col(route_col).withField(
        "hops", F.col("hops") + F.col(f"{route_col}.hops")
    )


def _finish_locally(routes: DataFrame, links_per_block: int) -> DataFrame:
    """Keep the shortest of any parallel routes, resolve routes within each task's blocks, and materialize the result."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, links_per_block):
            yield from resolve_local_routes(block).to_batches()

    shortest_routes = routes.groupBy("source", "target", "stock", "is_new").agg(
        F.min("hops").alias("hops")
    )
    return materialize(
        shortest_routes.mapInArrow(
            resolve_partition, shortest_routes.schema.toNullable()
        )
    )
