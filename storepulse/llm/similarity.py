"""Near-duplicate text clustering: connected components of the verified matches between texts sharing an LSH bucket.

1. Compute a MinHash signature for every text. Texts that share a bucket with another row are deduplicated and become
   the candidates (``suspects``).
2. Turn each bucket into a star graph whose hub is its most central text, and verify one edge per member.
3. Two members can match each other without matching the hub. If a bucket still spans several components, the members
   outside its largest component become hubs too. A bucket of near-duplicates has few of these, regardless of its size.

Stars are verified in tiles of bounded size, and only edges that connect two components are emitted. A bucket's
candidate pairs are never materialised as rows, and no match among them is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_empty
from storepulse.llm.blocks import RaggedArray, iter_block_slices, is_run_start
from storepulse.llm.corpus import (
    map_text_blocks,
    group_by_shard,
    compute_shard_count,
    stored,
    text_digest,
)
from storepulse.llm.minhash import LshConfig, hash_to_bucket, verify_star_candidates
from storepulse.operators.components import connected_components
from storepulse.operators.joins import lookup
from storepulse.operators.kernels import rebatch
from storepulse.operators.ordered import top_k_per_group

# Number of bucket entries that a task sorts at a time.
_ENTRIES_PER_SHARD = 1 << 20
# When a bucket has more blocks of hub text than this, pruning by shingle counts is cheaper than tiled verification.
_HOT_BUCKET_BLOCKS = 4
# Target bytes of member text per tile, increased when the hubs are large. Small tiles balance the load across tasks.
_TILE_BYTES = 1 << 17


def assign_similarity_classes(rows: DataFrame, scheme: LshConfig) -> DataFrame:
    """Return ``rows`` with ``text`` replaced by ``digest``, ``n_shingles`` and a ``class_key`` identifying its cluster.

    The key is null for rows with no bucket collision, which is the common case. A text without shingles has no
    buckets, so it never matches, even its exact duplicates. Shingles are compared by their 64-bit hashes.
    """
    passthrough_columns = [name for name in rows.columns if name != "text"]
    text = null_to_empty("text")
    tag = F.xxhash64(text)
    digest = text_digest().alias("digest")
    signatures = rows.select(
        *passthrough_columns,
        digest,
        tag.alias("tag"),
        _signature(scheme).alias("signature"),
    )
    signatures = stored(
        signatures.select(*passthrough_columns, "digest", "tag", "signature.*")
    )

    colliding_tags = stored(_find_colliding_tags(signatures, scheme.bands))
    texts = (
        rows.select(text.alias("text"))
        .join(colliding_tags, tag == F.col("tag"), "left_semi")
        .distinct()
    )
    # A text cannot be split, so cap its size at one block when planning tiles.
    size = F.least(F.octet_length("text"), F.lit(scheme.block_bytes)).alias("size")
    buckets = _signature(scheme)["buckets"].alias("buckets")
    suspects = stored(
        texts.select(
            F.monotonically_increasing_id().alias("id"), digest, "text", size, buckets
        )
    )

    clusters = _with_component(
        suspects.select("id", "digest"), _cluster_candidates(suspects, scheme)
    )
    class_key = F.col("component").alias("class_key")
    return signatures.join(clusters, "digest", "left").select(
        *passthrough_columns, "digest", "n_shingles", class_key
    )


def _signature(scheme: LshConfig) -> Column:
    return map_text_blocks(
        scheme.signer,
        "n_shingles long, buckets array<long>",
        block_bytes=scheme.block_bytes,
    )


def _find_colliding_tags(signatures: DataFrame, bands: int) -> DataFrame:
    """Return the ``tag`` (text hash) of every text that shares a bucket with another row, possibly with duplicates.

    Most buckets have one member, so entries are shuffled as arrays rather than rows. Each block detects its own
    collisions map-side and emits one entry per bucket, which prevents a hot bucket from skewing its shard.
    """
    n_shards = compute_shard_count(
        signatures.sparkSession, signatures.count() * bands, _ENTRIES_PER_SHARD
    )

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, _ENTRIES_PER_SHARD // bands):
            buckets, tags, colliding = _find_bucket_collisions(
                RaggedArray.of(block["buckets"]).values,
                block["tag"].to_numpy().repeat(bands),
            )
            shard_ids = hash_to_bucket(buckets.view(np.uint64), n_shards).astype(
                np.int32
            )
            starts = np.flatnonzero(is_run_start(shard_ids))
            lengths = np.diff(starts, append=len(shard_ids))
            colliding_lengths = np.diff(
                np.linspace(0, len(colliding), len(starts) + 1).astype(np.int64)
            )
            arrays = [
                RaggedArray(buckets, lengths),
                RaggedArray(tags, lengths),
                RaggedArray(colliding, colliding_lengths),
            ]
            yield pa.record_batch(
                [shard_ids[starts], *map(RaggedArray.to_arrow, arrays)],
                ["shard", "buckets", "tags", "found"],
            )

    def merge_collisions(shard: pa.Table) -> pa.Table:
        buckets, tags, colliding = (
            RaggedArray.of(shard[name]).values for name in ("buckets", "tags", "found")
        )
        return pa.table(
            {"tag": np.union1d(colliding, _find_bucket_collisions(buckets, tags)[2])}
        )

    entries = signatures.where("n_shingles > 0").select("tag", "buckets")
    sharded = entries.mapInArrow(
        shard_entries,
        "shard int, buckets array<long>, tags array<long>, found array<long>",
    )
    return group_by_shard(sharded).applyInArrow(merge_collisions, "tag long")


def _find_bucket_collisions(
    buckets: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct buckets, one representative tag per bucket, and all tags involved in a collision."""
    order = np.argsort(buckets)
    buckets, tags = buckets[order], tags[order]
    is_first = is_run_start(buckets)
    collision_indices = np.flatnonzero(~is_first)
    return (
        buckets[is_first],
        tags[is_first],
        np.union1d(tags[collision_indices], tags[collision_indices - 1]),
    )


def _cluster_candidates(suspects: DataFrame, scheme: LshConfig) -> DataFrame:
    """Cluster the candidate texts, returning the result in the format of ``connected_components``."""
    spokes = stored(_assign_bucket_hubs(suspects))
    parents = connected_components(
        _confirmed(_build_initial_stars(spokes), suspects, scheme)
    )

    unresolved_stars = stored(
        _build_cross_component_stars(_with_component(spokes.drop("hub"), parents))
    )
    (max_hub_bytes,) = unresolved_stars.agg(F.max("hub_bytes")).first()
    if max_hub_bytes is None:
        return parents
    if max_hub_bytes > _HOT_BUCKET_BLOCKS * scheme.block_bytes:
        unresolved_stars = _build_cross_component_stars(
            stored(_prune_hot_buckets(unresolved_stars, suspects, scheme))
        )
    return connected_components(
        _confirmed(unresolved_stars, suspects, scheme).union(parents)
    )


def _assign_bucket_hubs(suspects: DataFrame) -> DataFrame:
    """Return each bucket's non-hub members with its ``hub``, the text whose shared buckets have the most members in total.

    Among near-duplicates this is the least edited text. It matches most of the others and is the hub of most of their
    buckets, so each text is compared with few hubs and few are left for the second pass.
    """
    entries = suspects.select(F.explode("buckets").alias("bucket"), "id", "size")
    colliding = lookup(
        entries,
        entries.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
        "inner",
    )
    members = stored(
        colliding.select(
            *entries.columns,
            F.sum("count").over(Window.partitionBy("id")).alias("company"),
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "size", "id"))["id"].alias("hub")
    )
    return lookup(members.drop("company"), hubs, ["bucket"], "inner").where(
        F.col("id") != F.col("hub")
    )


def _with_component(texts: DataFrame, parents: DataFrame) -> DataFrame:
    joined = texts.join(parents.withColumnRenamed("node", "id"), "id", "left")
    return joined.select(*texts.columns, F.coalesce("parent", "id").alias("component"))


def _build_initial_stars(spokes: DataFrame) -> DataFrame:
    """Build one star per hub from the members of all its buckets, so that each edge is verified only once."""
    endpoints = F.array(
        F.struct("id", "size"),
        F.struct(F.col("hub").alias("id"), F.lit(None).alias("size")),
    )
    members = spokes.select(
        F.col("hub").alias("bucket"), F.inline(endpoints)
    ).distinct()
    star_sizes = members.groupBy("bucket").agg(
        F.sum("size").alias("all_bytes"), F.min("size").alias("hub_bytes")
    )
    return lookup(members, star_sizes, ["bucket"], "inner").withColumns(
        {"component": F.col("id"), "is_hub": F.col("id") == F.col("bucket")}
    )


def _build_cross_component_stars(members: DataFrame) -> DataFrame:
    """Build stars for buckets that span several components, marking all members outside the largest one as hubs.

    Near-duplicates collide in many bands, so buckets with identical members are deduplicated.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("bytes"), F.bit_xor(F.xxhash64("id")).alias("roster")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("bytes", "component"))["component"].alias("largest"),
        F.sum("bytes").alias("all_bytes"),
        (F.sum("bytes") - F.max("bytes")).alias("hub_bytes"),
        F.bit_xor("roster").alias("roster"),
    )
    unresolved_buckets = top_k_per_group(
        bucket_stats.where("hub_bytes > 0"), ["roster", "all_bytes"], ["bucket"], 1
    )
    return members.join(unresolved_buckets, "bucket").select(
        *members.columns,
        "all_bytes",
        "hub_bytes",
        (F.col("component") != F.col("largest")).alias("is_hub"),
    )


def _prune_hot_buckets(
    stars: DataFrame, suspects: DataFrame, scheme: LshConfig
) -> DataFrame:
    """Drop the members of hot buckets that provably cannot match a text in another component.

    Shared boilerplate fills buckets with otherwise dissimilar texts. Only shingles that also occur in another
    component can contribute to a new edge, so a text is pruned if it has too few of them to match even the bucket's
    smallest shingle set. Pruning is linear in the number of texts, whereas tiled verification is quadratic.
    """

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        shingle_sets = scheme.shingle(texts).as_sets()
        return RaggedArray(
            shingle_sets.values.view(np.int64), shingle_sets.lengths
        ).to_arrow()

    is_hot = F.col("hub_bytes") > _HOT_BUCKET_BLOCKS * scheme.block_bytes
    texts = suspects.join(
        stars.where(is_hot).select("id", "component").distinct(), "id"
    )
    shingles = map_text_blocks(
        lambda: compute_shingle_sets, "array<long>", block_bytes=scheme.block_bytes
    )
    shingle_sets = stored(texts.select("id", "component", shingles.alias("shingles")))
    occurrences = shingle_sets.select(
        "id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_shared")
    )
    flagged = lookup(occurrences, shingle_flags.where("is_shared"), ["shingle"])
    counts = flagged.groupBy("id").agg(
        F.count("*").alias("n_shingles"), F.count("is_shared").alias("shared")
    )

    hot_members = stored(stars.where(is_hot).join(counts, "id"))
    min_set_sizes = hot_members.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest")
    )
    can_match = scheme.links(
        F.col("shared"), F.col("n_shingles"), F.greatest("shared", "smallest")
    )
    columns = ["bucket", "id", "size", "component"]
    retained = (
        lookup(hot_members, min_set_sizes, ["bucket"]).where(can_match).select(*columns)
    )
    return stars.where(~is_hot).select(*columns).union(retained)


def _confirmed(stars: DataFrame, suspects: DataFrame, scheme: LshConfig) -> DataFrame:
    """Return the verified cross-component edges in ``stars``. Each (hub block, member block) pair forms one tile."""
    hub_bytes = F.col("hub_bytes")
    member_bytes = F.least(
        F.greatest(4 * hub_bytes, F.lit(_TILE_BYTES)), F.lit(scheme.block_bytes)
    )
    hub_blocks = F.ceil(hub_bytes / scheme.block_bytes)
    member_blocks = F.ceil(F.col("all_bytes") / member_bytes)
    row_start = F.pmod(F.xxhash64("id"), hub_blocks) * member_blocks
    column = F.pmod(F.xxhash64("id"), member_blocks)
    member_tiles = F.sequence(
        column, column + (hub_blocks - 1) * member_blocks, member_blocks
    )
    hub_tiles = F.when(
        F.col("is_hub"), F.sequence(row_start, row_start + member_blocks - 1)
    ).otherwise(F.array())
    tiled = stars.withColumn(
        "number", F.explode(F.array_union(member_tiles, hub_tiles))
    ).select(
        F.xxhash64("bucket", "number").alias("tile"),
        "id",
        "component",
        (
            F.col("is_hub")
            & F.col("number").between(row_start, row_start + member_blocks - 1)
        ).alias("is_hub"),
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            verify_star_candidates(block, scheme)
            for block in _rebatch_by_tile(batches, scheme.block_bytes)
        )

    with_texts = (
        tiled.join(suspects.select("id", "text"), "id")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return stored(with_texts.mapInArrow(verify_tiles, "source long, target long"))


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``tile`` so that no tile is split across blocks."""
    pending: list[pa.RecordBatch] = []
    for chunk in (
        batch[block_slice]
        for batch in batches
        for block_slice in iter_block_slices(batch["text"], block_bytes)
    ):
        block = pa.Table.from_batches([*pending, chunk])
        last_tile_start = int(
            np.flatnonzero(is_run_start(block["tile"].to_numpy()))[-1]
        )
        if last_tile_start:
            yield block[:last_tile_start]
        pending = block[last_tile_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
