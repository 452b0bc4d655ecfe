"""Exact top-k similarity search between probes (queries) and products, without materializing their cross join.

Probes have ``probe`` (any identifier), ``category`` (null matches any) and ``features``; items have ``productid``,
``category`` and ``features``. Tasks score blocks of both by matrix multiplication and emit only each probe's top ``k``.
The results have ``probe``, ``rank``, ``productid``, ``similarity`` and ``grade``, the similarity scaled by 1e9.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from storepulse.operators.frames import spread
from storepulse.operators.joins import lookup
from storepulse.operators.kernels import Similarity, find_top_k_matches
from storepulse.operators.ordered import top_k_per_group
from storepulse.sources import schemas
from storepulse.workspace import cached, materialize, materialize_all

# Broadcast thresholds: the maximum number of probes and the maximum size of each probe.
MAX_BROADCAST_PROBES = 8192
MAX_BROADCAST_PROBE_BYTES = 32_768

# Approximate number of probes, and of items, per tile.
TILE_ROWS = 8192

# Maps the probes and items of one tile to its result batches.
TileFunction = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]


def find_top_matches(
    probes: DataFrame,
    items: DataFrame,
    similarity: Similarity,
    k: int,
    broadcast_probes: int = MAX_BROADCAST_PROBES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find the ``k`` most similar items for each probe.

    If there are few enough probes, they are broadcast and the items are scored in place without a shuffle.
    Otherwise, and for any oversized probe, both sides are partitioned into tiles. A probe with a category is
    compared only with items in that category; a probe without one is compared with all items.
    """
    probes = probes.select("probe", "category", "features")
    items = items.select("productid", "category", "features")
    is_small = (
        F.octet_length(F.to_json(F.struct(*probes.columns)))
        <= MAX_BROADCAST_PROBE_BYTES
    )
    with cached(probes):
        total_count, small_count = probes.agg(
            F.count("*"), F.count_if(is_small)
        ).first()
        if small_count > broadcast_probes:
            return _find_top_matches_by_category(
                probes, items, similarity, k, tile_rows
            )
        probes_bc = items.sparkSession.sparkContext.broadcast(
            probes.where(is_small).toArrow()
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return find_top_k_matches(probes_bc.value, batches, similarity, k)

        matches = _merge_top_matches(
            items.mapInArrow(score_partition, _build_match_schema(probes)), k
        )
        if small_count == total_count:
            return matches
        return matches.union(
            _find_top_matches_by_category(
                probes.where(~is_small), items, similarity, k, tile_rows
            )
        )


def top_matches_by_cell(
    probes: DataFrame,
    items: DataFrame,
    similarity: Similarity,
    k: int,
    tile_rows: int = TILE_ROWS,
    tile_items: int | None = None,
) -> DataFrame:
    """Find the ``k`` most similar items for each probe among those that share a ``cell`` with one of its rows.

    Both inputs are read twice, so materialize them first. If the probes have a ``known`` array column, each row
    excludes the products listed in it.
    """

    def score_tile(
        probe_block: pa.Table, item_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        return find_top_k_matches(probe_block, [item_block], similarity, k)

    probes = probes.select(
        "cell", "probe", "category", "features", *{"known"}.intersection(probes.columns)
    )
    items = items.select("cell", "productid", "category", "features")
    return find_top_matches_in_tiles(
        probes, items, "cell", score_tile, k, tile_rows, tile_items or tile_rows
    )


def find_top_matches_in_tiles(
    probes: DataFrame,
    items: DataFrame,
    key: str,
    score_fn: TileFunction,
    k: int,
    tile_rows: int,
    tile_items: int,
) -> DataFrame:
    """Apply ``score_fn`` to each tile with ``map_tiles`` and keep each probe's top ``k`` matches."""
    return _merge_top_matches(
        map_tiles(
            probes,
            items,
            key,
            score_fn,
            _build_match_schema(probes),
            tile_rows,
            tile_items,
        ),
        k,
    )


def map_tiles(
    probes: DataFrame,
    items: DataFrame,
    key: str,
    tile_fn: TileFunction,
    schema: StructType,
    tile_rows: int,
    tile_items: int,
) -> DataFrame:
    """Apply ``tile_fn`` to tiles of about ``tile_rows`` probes and ``tile_items`` items that have the same ``key``.

    For each key, both sides are hash-partitioned into shards according to their row counts, and every pair of shards
    forms one tile. This splits a skewed key into many tasks of bounded size.
    """

    def count_shards(df: DataFrame, count_col: str, rows_per_shard: int) -> DataFrame:
        return df.groupBy(key).agg(
            F.ceil(F.count("*") / rows_per_shard).alias(count_col)
        )

    shard_counts = materialize(
        count_shards(probes, "probe_shards", tile_rows).join(
            count_shards(items, "item_shards", tile_items), key
        )
    )

    def group_by_tile(df: DataFrame, id_col: str, shard_col: str, other_shard_col: str):
        tiles = lookup(df, shard_counts, [key], "inner").select(
            *df.columns,
            F.pmod(F.xxhash64(id_col), f"{shard_col}s").alias(shard_col),
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"{other_shard_col}s") - 1)
            ).alias(other_shard_col),
        )
        tile_keys = (key, "probe_shard", "item_shard")
        return spread(tiles.toDF(*tiles.columns), *tile_keys).groupBy(*tile_keys)

    empty_table = to_arrow_schema(schema).empty_table()

    def process_tile(probe_block: pa.Table, item_block: pa.Table) -> pa.Table:
        batches = list(tile_fn(probe_block, item_block))
        return pa.Table.from_batches(batches) if batches else empty_table

    tiles = group_by_tile(probes, "probe", "probe_shard", "item_shard").cogroup(
        group_by_tile(items, "productid", "item_shard", "probe_shard")
    )
    return tiles.applyInArrow(process_tile, schema)


def _find_top_matches_by_category(
    probes: DataFrame, items: DataFrame, similarity: Similarity, k: int, tile_rows: int
) -> DataFrame:
    probes, items = materialize_all(probes, items)
    category_cell = F.concat(F.lit("in "), "category")
    global_cell = F.lit("all")
    probes = probes.withColumn("cell", F.coalesce(category_cell, global_cell))
    items = items.withColumn(
        "cell", F.explode(F.array_compact(F.array(category_cell, global_cell)))
    )
    return top_matches_by_cell(probes, items, similarity, k, tile_rows)


def _build_match_schema(probes: DataFrame) -> StructType:
    probe_type = probes.schema["probe"].dataType
    return schemas.struct(
        probe=probe_type,
        productid=schemas.TEXT,
        similarity=schemas.DOUBLE,
        grade=schemas.LONG,
    )


def _merge_top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Merge and materialize the per-task matches. With their size known, a join can avoid shuffling the catalog."""
    return materialize(
        top_k_per_group(matches, ["probe"], [F.desc("grade"), "productid"], k)
    )
