"""Derive the latest state of each key from a changelog of full-row versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.ordered import top_k_per_group


def get_latest_per_key(
    changelog: DataFrame, keys: Sequence[str], order: Column | str = "log_offset"
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key. Tied rows must be exact duplicates.

    Each task keeps only its latest row per key before the shuffle, so a hot key shuffles one row per task.
    """
    if changelog.isStreaming:
        payload = F.struct(*changelog.drop(*keys).columns)
        return (
            changelog.groupBy(*keys)
            .agg(F.max_by(payload, order).alias("_last"))
            .select(*keys, "_last.*")
        )
    return top_k_per_group(changelog, keys, [F.desc(order)], 1, name="_age").select(
        *keys, *changelog.drop(*keys).columns
    )


def drop_tombstones(profile_log: DataFrame) -> DataFrame:
    """Filter tombstones out of a profile changelog. They are treated as no-ops, not deletes."""
    return profile_log.where(~F.col("tombstone")).drop("tombstone")


def get_current_profiles(profile_log: DataFrame, key: str) -> DataFrame:
    """Return the latest profile of each user or product in a changelog."""
    return get_latest_per_key(
        drop_tombstones(profile_log).drop("logged_at"), [key]
    ).drop("log_offset")


def get_latest_products(
    changelog: DataFrame, *columns: str, keep_blank_id: bool = True
) -> DataFrame:
    """Return ``columns`` from each product's latest version in the inventory or metadata changelog."""
    has_id = (
        F.col("productid").isNotNull() if keep_blank_id else F.col("productid") != ""
    )
    versions = changelog.where(has_id).select("productid", "log_offset", *columns)
    return get_latest_per_key(versions, ["productid"]).drop("log_offset")


def pack_versions(
    changelog: DataFrame,
    key: str,
    name: str,
    columns: Sequence[str],
    order: str = "log_offset",
) -> DataFrame:
    """Pack each row into the struct ``name``, so several changelogs can be unioned and reduced in one aggregation."""
    return changelog.select(key, F.struct(order, *columns).alias(name))


def latest_version(name: str, order: str = "log_offset") -> Column:
    """Return an aggregate expression for the latest struct built by ``pack_versions``, or null if the key has none."""
    return F.max_by(name, f"{name}.{order}").alias(name)


def compact_log(changelog: DataFrame, key: str) -> DataFrame:
    """Keep the latest message per key, including tombstones, and count the superseded ones in ``rows_removed``."""
    latest_message = F.max_by(F.struct(*changelog.columns), "log_offset").alias("last")
    return (
        changelog.groupBy(key)
        .agg(latest_message, (F.count("*") - 1).alias("rows_removed"))
        .select("last.*", "rows_removed")
    )
