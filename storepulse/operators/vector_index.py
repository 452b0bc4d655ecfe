"""A two-level inverted file (IVF) index for approximate nearest neighbour search.

Vectors are clustered into regions around k-means centroids, and tasks split each region into small cells. Only the
region centroids are broadcast; the cell centroids stay in a table, so cells remain small at any catalog size.
A search selects its nearest regions, then their nearest cells, and scores only those cells. The number needed at each
level depends on how clustered the vectors are, so it is calibrated for every batch of searches.

A larger catalog often requires probing more cells, so the search avoids creating a row per (probe, cell) pair. Similar
regions have adjacent ids, and their cells are packed into search shards (the ``shelf`` column) of thousands of cells.
A probe (a query vector) is shuffled once to each search shard it needs, with a bitmask of the cells to score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from storepulse.functions.nulls import null_to_empty
from storepulse.operators.frames import spread, sum_matrices
from storepulse.operators.joins import lookup
from storepulse.operators.kernels import (
    to_list_array,
    to_matrix,
    best_on_shelf,
    sum_vectors_by_cell,
    assign_probe_cells,
    distinct_unit_vectors,
    sort_by_similarity,
    find_nearest_cells,
    cluster_into_cells,
    normalize_rows,
    vector_cosines,
)
from storepulse.operators.nearest import (
    map_tiles,
    find_top_matches,
    top_matches_by_cell,
    find_top_matches_in_tiles,
)
from storepulse.operators.ordered import top_k_per_group, with_rank
from storepulse.operators.search import (
    SEARCH_KEYS,
    normalize_search_requests,
    has_nonzero_embedding,
    build_vector_probes,
)
from storepulse.settings import NUM_SEARCH_RESULTS
from storepulse.sources.sinks import KeyedTable
from storepulse.workspace import materialize

VECTORS_PER_CELL = 128
VECTORS_PER_REGION = 8192
# Region centroids are broadcast, so cap their count (16 MB at 64 dimensions). Past the cap, regions get more cells.
MAX_REGIONS = 65_536
TARGET_RECALL = 0.97
# At build time, larger regions are hash-partitioned into shards that are clustered into cells independently.
_VECTORS_PER_SHARD = 4 * VECTORS_PER_REGION
_TRAINING_ITERATIONS = 3
_PROBE_SAMPLE_SIZE = 512
# A probe's best matches are often excluded as ``known``, so such searches are calibrated on this multiple of k.
_KNOWN_REACH = 4
_ALL_CELLS = 2**31 - 1
# Regions whose ids differ only in this many low bits form a zone. A task ranks a zone's cells for its probes.
_ZONE_BITS = 9
_ZONE_TILE_PROBES = 1 << 14
_ZONE_TILE_CELLS = 1 << 16
# Search shard size limits: the approximate maximum vector count, and the maximum float count (64 MB).
_SHELF_VECTORS, _SHELF_NUMBERS = 1 << 19, 1 << 24
# Approximate cost of one probe row in a search shard, including its matches, relative to one product row.
_PROBE_WEIGHT = 4
_MIN_TILE_PROBES = 1024
_INDEX_ROW_SCHEMA = (
    "region int, cell string, productid string, category string, embedding array<float>"
)


class ProbeLimits(NamedTuple):
    """The number of nearest ``regions`` searched per probe, and the total number of ``cells`` scored within them."""

    regions: int
    cells: int


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of region ``centroids``, cell centroids (``cells``) and ``postings`` (product vectors and cells).

    Each cell has one row per category it contains, plus one row with the empty category, which acts as a wildcard.
    """

    centroids: np.ndarray
    cells: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, product_vectors: DataFrame, path: str, regions: int | None = None
    ) -> VectorIndex:
        """Index all non-zero vectors and write the index to ``path``, atomically replacing any existing one."""
        spark = product_vectors.sparkSession
        embedding = F.col("embedding").cast("array<float>")
        vectors = product_vectors.where(has_nonzero_embedding()).select(
            "productid", "category", embedding
        )
        centroids = _train_centroids(vectors, regions)
        index_rows = _assign_cells(
            materialize(
                vectors.withColumn(
                    "region", _make_region_router(spark, centroids, 1)("embedding")[0]
                )
            )
        )
        # Store all centroids in the same table, as rows with a null productid, so they always match the index version.
        centroid_rows = spark.createDataFrame(
            pa.table(
                {
                    "region": np.arange(len(centroids), dtype=np.int32),
                    "embedding": to_list_array(centroids),
                }
            )
        )
        KeyedTable(spark, path).replace(
            index_rows.unionByName(centroid_rows.coalesce(1), allowMissingColumns=True)
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load the index that ``build`` wrote to ``path``."""
        index_rows = KeyedTable(
            spark, path, schema=StructType.fromDDL(_INDEX_ROW_SCHEMA)
        ).read()
        has_cell = F.col("cell").isNotNull()
        has_product = F.col("productid").isNotNull()
        centroid_rows = (
            index_rows.where(~has_cell)
            .select("region", "embedding")
            .toArrow()
            .sort_by("region")
        )
        centroids = to_matrix(centroid_rows["embedding"], np.float32)
        return cls(
            centroids,
            index_rows.where(has_cell & ~has_product),
            index_rows.where(has_product),
        )

    def search(
        self,
        probes: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        by_category: bool = True,
        known: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``k`` products for each probe, scanning enough of its nearest cells to reach ``recall``.

        Only regions and cells containing a product in the probe's category are considered, and at least ``k`` of each
        are searched, so a probe gets ``k`` products if its category has that many. The (``probe``, ``productid``)
        pairs in ``known`` are excluded. They are grouped by search shard, so a probe can have any number of exclusions.
        """
        probes = materialize(probes.select("probe", "category", "features"))
        limits = self.visits_for(
            probes, k, recall, by_category, 1 if known is None else _KNOWN_REACH
        )
        cell_keys = self.cells.where(F.col("category") == "").select("region", "cell")
        ranked_cells = with_rank(cell_keys, [], ["region", "cell"], "rank")
        cell_ordinals = materialize(
            ranked_cells.select("cell", (F.col("rank") - 1).alias("number"))
        )
        num_cores = probes.sparkSession.sparkContext.defaultParallelism
        shard_capacity = min(_SHELF_VECTORS, _SHELF_NUMBERS // self.centroids.shape[1])
        cells_per_shard = _choose_cells_per_shard(
            cell_ordinals.count(), probes.count(), num_cores, shard_capacity
        )

        shard_probes = materialize(
            self._stops(probes, cell_ordinals, limits, by_category, cells_per_shard)
        )
        probes_per_tile = min(
            max(math.ceil(shard_probes.count() / num_cores), _MIN_TILE_PROBES),
            math.ceil(shard_capacity / 2),
        )
        shard_id = F.floor(F.col("number") / cells_per_shard)
        cell_offset = F.col("number") % cells_per_shard
        items = lookup(self._items(), cell_ordinals, ["cell"], "inner").select(
            "productid",
            "category",
            "features",
            shard_id.alias("shelf"),
            cell_offset.alias("place"),
        )
        if known is not None:
            known_with_shard = lookup(
                known, items.select("productid", "shelf"), ["productid"], "inner"
            )
            exclusions = known_with_shard.groupBy("probe", "shelf").agg(
                F.collect_set("productid").alias("known")
            )
            shard_probes = shard_probes.join(exclusions, ["probe", "shelf"], "left")
        return find_top_matches_in_tiles(
            shard_probes,
            items,
            "shelf",
            partial(best_on_shelf, k=k),
            k,
            probes_per_tile,
            shard_capacity * 5 // 4,
        )

    def visits_for(
        self,
        probes: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        by_category: bool = True,
        k_multiplier: int = 1,
    ) -> ProbeLimits:
        """Estimate the limits that reach ``recall`` on the exact top ``k_multiplier * k`` matches of a probe sample.

        The allowed miss rate, ``1 - recall``, is split evenly between the region and cell levels.
        """

        def estimate_limit(matches: DataFrame, rank: Column) -> int:
            return max(
                k,
                math.ceil(
                    matches.agg(F.percentile(rank, (1 + recall) / 2)).first()[0] or 0
                ),
            )

        sample = materialize(
            probes.orderBy(F.xxhash64("probe")).limit(_PROBE_SAMPLE_SIZE)
        )
        exact_matches = find_top_matches(
            sample, self._items(), vector_cosines, k_multiplier * k
        )
        ground_truth = exact_matches.select("probe", "productid").join(
            self.postings, "productid"
        )
        num_regions = len(self.centroids)
        if num_regions > k:
            ranked_regions = self._route(sample, num_regions, by_category)
            num_regions = estimate_limit(
                ground_truth.join(ranked_regions, "probe"),
                F.array_position("regions", F.col("region")),
            )
        ranked_cells = self._nearest_cells(
            sample, ProbeLimits(num_regions, _ALL_CELLS), by_category
        )
        return ProbeLimits(
            num_regions,
            estimate_limit(
                ground_truth.join(ranked_cells, ["probe", "cell"]), F.col("rank")
            ),
        )

    def _items(self) -> DataFrame:
        return self.postings.withColumnRenamed("embedding", "features")

    def _stops(
        self,
        probes: DataFrame,
        cell_ordinals: DataFrame,
        visits: ProbeLimits,
        by_category: bool,
        cells_per_shard: int,
    ) -> DataFrame:
        """Pair each probe with every search shard (``shelf``) it needs and a bitmask of cells to score (``itinerary``).

        If a probe's regions span several zones, the full ``visits`` limits apply separately in each zone.
        """
        broadcast_centroids, (num_regions, num_cells) = (
            probes.sparkSession.sparkContext.broadcast(self.centroids),
            visits,
        )

        def select_cells(
            probe_block: pa.Table, cell_block: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            return assign_probe_cells(
                probe_block,
                cell_block,
                broadcast_centroids.value,
                num_regions,
                num_cells,
                cells_per_shard,
            )

        def get_zone(region: Column) -> Column:
            return F.shiftright(region, _ZONE_BITS)

        if len(self.centroids) > 1 << _ZONE_BITS:
            zones = F.explode(F.array_distinct(F.transform("regions", get_zone))).alias(
                "zone"
            )
            zone_probes = materialize(
                self._route(probes, num_regions, by_category).select(
                    *probes.columns, zones
                )
            )
        else:
            zone_probes = probes.withColumn("zone", F.lit(0))
        numbered_cells = lookup(
            self.cells.drop("productid"), cell_ordinals, ["cell"], "inner"
        )
        cells = numbered_cells.withColumnsRenamed(
            {"cell": "productid", "embedding": "features"}
        )
        cells = cells.withColumn("zone", get_zone(F.col("region")))
        schema = StructType(
            [*probes.schema, *StructType.fromDDL("shelf long, itinerary array<long>")]
        )
        return map_tiles(
            zone_probes,
            cells,
            "zone",
            select_cells,
            schema,
            _ZONE_TILE_PROBES,
            _ZONE_TILE_CELLS,
        )

    def _nearest_cells(
        self, probes: DataFrame, visits: ProbeLimits, by_category: bool
    ) -> DataFrame:
        """Rank the nearest cells of each probe by running the product search one level up, with cells as products."""
        routed_probes = materialize(self._route(probes, visits.regions, by_category))
        region_probes = routed_probes.withColumns(
            {"category": null_to_empty("category"), "cell": F.explode("regions")}
        )
        cell_centroids = self.cells.select("region", "cell", "category", "embedding")
        items = cell_centroids.toDF("cell", "productid", "category", "features")
        nearest_cells = top_matches_by_cell(
            region_probes, items, vector_cosines, visits.cells
        )
        return nearest_cells.select("probe", "rank", F.col("productid").alias("cell"))

    def _route(self, probes: DataFrame, count: int, by_category: bool) -> DataFrame:
        """Add a ``regions`` column with each probe's ``count`` nearest regions, closest first."""
        spark = probes.sparkSession
        if by_category:
            # The collected set is bounded by MAX_REGIONS, regardless of how many products the category has.
            cells_by_category = self.cells.groupBy(F.col("category").alias("scope"))
            category_regions = cells_by_category.agg(
                F.collect_set("region").alias("regions")
            )
            probes = lookup(
                probes.withColumn("scope", null_to_empty("category")),
                category_regions,
                ["scope"],
                "inner",
            )
            nearest_regions = _make_region_router(spark, self.centroids, count)(
                "features", "regions"
            )
        else:
            non_empty_regions = (
                self.cells.select("region").distinct().toArrow()["region"].to_numpy()
            )
            empty_regions = np.setdiff1d(
                np.arange(len(self.centroids)), non_empty_regions
            )
            nearest_regions = _make_region_router(
                spark, self.centroids, count, empty_regions
            )("features")
        return probes.select(
            "probe", "category", "features", nearest_regions.alias("regions")
        )


def approx_vector_search(
    requests: DataFrame,
    query_vectors: DataFrame,
    index: VectorIndex,
    k: int = NUM_SEARCH_RESULTS,
) -> DataFrame:
    """Return the top ``k`` indexed products per request. The category filter is exact; the ranking is approximate."""
    normalized_requests = normalize_search_requests(requests)
    matches = index.search(build_vector_probes(normalized_requests, query_vectors), k)
    results = matches.select(
        "probe.*",
        "rank",
        "productid",
        F.round("similarity", 3).alias("similarity_score"),
    )
    return lookup(normalized_requests, results, SEARCH_KEYS, "inner").select(
        "call_id", "rank", "productid", "similarity_score"
    )


def product_neighbours(
    product_vectors: DataFrame, index_path: str, k: int = NUM_SEARCH_RESULTS
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each product across all categories, excluding itself.

    Products with identical vectors share one search, and only ``k + 1`` of them are indexed, since no neighbour list
    can use more. A very large group of duplicates therefore costs no more than a few products.
    """
    embedding_hash = F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )
    products = product_vectors.where(has_nonzero_embedding()).select(
        "productid",
        F.lit(None).cast("string").alias("category"),
        "embedding",
        embedding_hash.alias("probe"),
    )
    representatives = materialize(
        top_k_per_group(products, ["probe"], ["productid"], k + 1)
    )
    probes = representatives.where(F.col("rank") == 1).withColumnRenamed(
        "embedding", "features"
    )
    matches = VectorIndex.build(representatives, index_path).search(
        probes, k + 1, by_category=False
    )

    # Cosines of duplicate vectors can differ in the last bit, so round them to keep that from affecting the order.
    neighbour = F.struct(
        (-F.round("similarity", 13)).alias("distance"),
        F.col("productid").alias("neighbour_id"),
    )
    neighbour_lists = matches.groupBy("probe").agg(
        F.sort_array(F.collect_list(neighbour)).alias("closest")
    )
    top_neighbours = F.slice(
        F.filter("closest", lambda match: match["neighbour_id"] != F.col("productid")),
        1,
        k,
    )
    products_with_neighbours = lookup(
        products.select("productid", "probe"), neighbour_lists, ["probe"], "inner"
    )
    return products_with_neighbours.select(
        "productid", F.posexplode(top_neighbours).alias("place", "match")
    ).select(
        "productid",
        (F.col("place") + 1).alias("rank"),
        "match.neighbour_id",
        F.round(-F.col("match.distance"), 3).alias("similarity_score"),
    )


def _choose_cells_per_shard(
    num_cells: int, probes: int, num_cores: int, shard_capacity: int
) -> int:
    """Return the number of cells per search shard, given that a shard holds up to ``shard_capacity`` vectors.

    Every core needs a tile. More shards replicate the probes more, while fewer shards replicate the products more.
    """
    balanced_shards = math.sqrt(
        num_cores * num_cells * VECTORS_PER_CELL / (_PROBE_WEIGHT * max(probes, 1))
    )
    num_shards = max(
        1,
        min(round(balanced_shards), num_cores),
        math.ceil(num_cells * VECTORS_PER_CELL / shard_capacity),
    )
    return max(1, math.ceil(num_cells / num_shards))


def _train_centroids(vectors: DataFrame, regions: int | None) -> np.ndarray:
    """Run a few iterations of spherical k-means over all vectors. Regions only need to be balanced, not converged."""
    regions = max(1, min(regions or vectors.count() // VECTORS_PER_REGION, MAX_REGIONS))
    seeds = (
        vectors.orderBy(F.xxhash64("productid")).limit(regions).toArrow()["embedding"]
    )
    if not len(seeds):
        return np.zeros((1, 1), np.float32)
    centroids = distinct_unit_vectors(seeds)
    for _ in range(_TRAINING_ITERATIONS if len(centroids) > 1 else 0):
        centroids = _update_centroids(vectors.select("embedding"), centroids)
    return sort_by_similarity(centroids)


def _assign_cells(vectors: DataFrame) -> DataFrame:
    """Cluster materialized vectors into cells within their ``region``, returning the postings and cell centroids."""
    shard_counts = vectors.groupBy("region").agg(
        F.ceil(F.count("*") / _VECTORS_PER_SHARD).alias("shards")
    )
    product_hash = F.xxhash64("productid")
    sharded_vectors = lookup(vectors, shard_counts, ["region"]).withColumns(
        {"draw": product_hash, "shard": F.pmod(product_hash, "shards")}
    )
    shards = spread(sharded_vectors, "region", "shard").groupBy("region", "shard")
    return shards.applyInArrow(
        lambda shard: cluster_into_cells(shard, VECTORS_PER_CELL, _TRAINING_ITERATIONS),
        _INDEX_ROW_SCHEMA,
    )


def _update_centroids(embeddings: DataFrame, centroids: np.ndarray) -> np.ndarray:
    broadcast_centroids = embeddings.sparkSession.sparkContext.broadcast(centroids)
    cluster_sums = sum_matrices(
        embeddings,
        lambda columns: sum_vectors_by_cell(columns, broadcast_centroids.value),
    )
    return normalize_rows(cluster_sums).astype(np.float32)


def _make_region_router(
    spark: SparkSession,
    centroids: np.ndarray,
    count: int,
    empty_regions: Sequence[int] = (),
):
    """Return a UDF mapping a vector column, and optionally a column of allowed regions, to the ``count`` nearest."""
    broadcast_regions = spark.sparkContext.broadcast((centroids, list(empty_regions)))

    def route(*columns: pa.Array) -> pa.Array:
        return find_nearest_cells(*broadcast_regions.value, count, *columns)

    return F.arrow_udf(route, ArrayType(IntegerType()))
