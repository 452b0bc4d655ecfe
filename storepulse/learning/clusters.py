"""Style clusters: merchandising themes that are more granular than categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.search import has_nonzero_embedding
from storepulse.workspace import materialize

NUM_STYLE_CLUSTERS = 20


def cluster_products_by_style(
    product_vectors: DataFrame, num_clusters: int = NUM_STYLE_CLUSTERS
) -> DataFrame:
    """Run k-means on normalized embeddings and return each product's cluster, centroid distance and cluster size."""
    raw_vector = array_to_vector(F.col("embedding")).alias("raw")
    vectors = product_vectors.where(has_nonzero_embedding()).select(
        "productid", raw_vector
    )
    normalized = materialize(
        Normalizer(inputCol="raw", outputCol="features").transform(vectors).drop("raw")
    )
    vector_hash = F.xxhash64("features")
    if not normalized.agg(F.min(vector_hash) < F.max(vector_hash)).first()[0]:
        # K-means requires at least two distinct vectors.
        assignments = normalized.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, maxIter=30, tol=2e-3, seed=1, predictionCol="cluster_id"
        )
        assignments = kmeans.fit(normalized).transform(normalized)

    centroids = assignments.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
        F.count("*").alias("cluster_size"),
    )
    squared_diffs = F.zip_with(
        vector_to_array(F.col("features")), "centre", lambda a, b: (a - b) * (a - b)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most ``num_clusters`` centroids.
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "productid", "cluster_id", distance.alias("distance"), "cluster_size"
    )
