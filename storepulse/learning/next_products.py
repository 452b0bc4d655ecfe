"""Next-product recommendations from collaborative filtering on the full click history.

Uses alternating least squares (ALS) for implicit feedback (Hu et al., 2008) to learn user and product latent factors.
A vector index retrieves each user's top unseen products, and short lists are backfilled with popular products.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import HOUR_MS
from storepulse.functions.nulls import filled, null_to_zero
from storepulse.operators.frames import explode_range, union_by_name
from storepulse.operators.joins import lookup
from storepulse.operators.ordered import top_k_per_group, with_rank
from storepulse.operators.vector_index import VectorIndex
from storepulse.workspace import materialize, materialize_all, resolve_output_folder

# Each ALS iteration shuffles a factor to every block that needs it, so use large blocks (about 100 MB of ratings).
_PAIRS_PER_BLOCK = 8_000_000


def recommend_next_products(
    clicks: DataFrame, k: int = 10, holdout_hours: int = 24
) -> DataFrame:
    """Return the top ``k`` products that each user has not clicked yet, ranked by ``score``.

    The last ``holdout_hours`` of clicks are held out for evaluation.
    """
    clicks = clicks.where(filled("userid", "productid", "ts"))
    cutoff = clicks.agg(
        F.try_subtract(F.max("ts"), F.lit(holdout_hours * HOUR_MS))
    ).scalar()
    train_clicks = clicks.where(F.col("ts") <= cutoff)
    interactions = materialize(
        train_clicks.groupBy("userid", "productid").agg(
            F.log1p(F.count("*")).alias("rating")
        )
    )
    ranked = _rank_unseen_products(interactions, k)
    columns = ("userid", "rank", "productid", "score")
    return ranked.select(*columns).unionByName(
        _backfill_with_popular(interactions, ranked, k).select(*columns)
    )


def _rank_unseen_products(interactions: DataFrame, k: int) -> DataFrame:
    """Rank up to ``k`` unseen products per user by ``score``, keeping only positive scores."""
    num_pairs = interactions.count()
    if not num_pairs:
        return interactions.withColumnRenamed("rating", "score").withColumn(
            "rank", F.lit(1)
        )
    users, products = materialize_all(
        _build_id_index(interactions, "userid", "user"),
        _build_id_index(interactions, "productid", "item"),
    )
    ratings = lookup(lookup(interactions, users, ["userid"]), products, ["productid"])
    als = ALS(rank=32, maxIter=8, regParam=0.3, alpha=10.0, implicitPrefs=True, seed=0)
    model = als.setNumBlocks(max(4, math.ceil(num_pairs / _PAIRS_PER_BLOCK))).fit(
        ratings
    )

    # Reduce maximum inner product search to cosine search by adding a dimension that gives all items the same norm.
    squared_norm = F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x)
    (max_squared_norm,) = model.itemFactors.agg(F.max(squared_norm)).first()
    null_category = F.lit(None).cast("string").alias("category")
    item_vectors = model.itemFactors.join(
        products, F.col("id") == F.col("item")
    ).select(
        "productid",
        null_category,
        F.array_append(
            "features", F.sqrt(max_squared_norm - squared_norm).cast("float")
        ).alias("embedding"),
    )
    user_vectors = model.userFactors.join(users, F.col("id") == F.col("user")).select(
        F.col("userid").alias("probe"),
        null_category,
        F.array_append("features", F.lit(0).cast("float")).alias("features"),
    )
    index = VectorIndex.build(
        materialize(item_vectors),
        resolve_output_folder(interactions.sparkSession, None),
    )
    seen_products = interactions.select(F.col("userid").alias("probe"), "productid")
    matches = index.search(
        user_vectors, k, by_category=False, known=seen_products
    ).where(F.col("grade") > 0)
    # Derive the score from ``grade``, which determines rank; the unrounded similarity may not be monotonic in rank.
    return matches.withColumnRenamed("probe", "userid").withColumn(
        "score", F.col("grade") / 1e9
    )


def _build_id_index(interactions: DataFrame, id_col: str, index_col: str) -> DataFrame:
    return with_rank(
        interactions.select(id_col).distinct(), [], [id_col], index_col
    ).withColumn(index_col, F.col(index_col).cast("int"))


def _backfill_with_popular(
    interactions: DataFrame, ranked: DataFrame, k: int
) -> DataFrame:
    """Backfill short lists with the most popular products that the user has neither clicked nor been recommended.

    For a user who has clicked n products, the n + k most popular products contain enough candidates.
    """
    popularity_ranks = with_rank(
        interactions.groupBy("productid").count(),
        [],
        [F.desc("count"), "productid"],
        "place",
    )
    excluded = union_by_name(
        interactions.select("userid", "productid"),
        ranked.select("userid", "productid", "rank"),
    )
    user_counts = excluded.groupBy("userid").agg(
        null_to_zero(F.max("rank")).alias("given"), F.count("*").alias("used")
    )
    candidate_ranks = explode_range(
        user_counts.where(F.col("given") < k),
        F.lit(1),
        F.col("used") + k - F.col("given"),
        "place",
    )
    candidates = lookup(candidate_ranks, popularity_ranks, ["place"], "inner").join(
        excluded, ["userid", "productid"], "left_anti"
    )
    backfill = top_k_per_group(candidates, ["userid"], ["place"], k).withColumn(
        "rank", F.col("rank") + F.col("given")
    )
    return backfill.where(F.col("rank") <= k).withColumn("score", F.lit(0.0))
