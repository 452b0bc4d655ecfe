"""Vector and keyword product search. Identical requests are deduplicated before scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.nulls import empty_to_null, filled, null_to_empty
from storepulse.functions.text import words
from storepulse.operators.documents import Encoder
from storepulse.operators.joins import lookup
from storepulse.operators.kernels import vector_cosines, word_cosines
from storepulse.operators.nearest import find_top_matches
from storepulse.settings import NUM_SEARCH_RESULTS
from storepulse.workspace import materialize

# Columns that identify a search: the query text and a category filter, where '' means all categories.
SEARCH_KEYS = ["query", "category"]


def has_nonzero_embedding() -> Column:
    """Return whether ``embedding`` is nonzero, since cosine similarity is undefined for a zero vector."""
    return (F.array_max("embedding") != 0) | (F.array_min("embedding") != 0)


def normalize_search_requests(requests: DataFrame) -> DataFrame:
    """Drop requests with a null query and replace null categories with ''."""
    return requests.where(filled("query")).withColumn(
        "category", null_to_empty("category")
    )


def build_vector_probes(queries: DataFrame, query_vectors: DataFrame) -> DataFrame:
    """Build one probe per distinct query and category, skipping queries without a nonzero embedding."""
    distinct_queries = queries.select(*SEARCH_KEYS).distinct()
    return lookup(
        distinct_queries,
        query_vectors.where(has_nonzero_embedding()),
        ["query"],
        "inner",
    ).select(
        F.struct(*SEARCH_KEYS).alias("probe"),
        empty_to_null("category").alias("category"),
        F.col("embedding").alias("features"),
    )


def similar_products(
    queries: DataFrame,
    query_vectors: DataFrame,
    product_vectors: DataFrame,
    k: int = NUM_SEARCH_RESULTS,
) -> DataFrame:
    """Return the top ``k`` products by cosine similarity for each distinct query and category filter."""
    items = product_vectors.where(has_nonzero_embedding()).withColumnRenamed(
        "embedding", "features"
    )
    matches = find_top_matches(
        build_vector_probes(queries, query_vectors), items, vector_cosines, k
    )
    return matches.select(
        "probe.*",
        "rank",
        "productid",
        F.round("similarity", 3).alias("similarity_score"),
    )


def vector_search(
    requests: DataFrame,
    query_vectors: DataFrame,
    product_vectors: DataFrame,
    k: int = NUM_SEARCH_RESULTS,
) -> DataFrame:
    """Return the ``k`` nearest products for each request. The category filter is applied before ranking."""
    queries = normalize_search_requests(requests)
    hits = similar_products(queries, query_vectors, product_vectors, k)
    return _build_search_results(queries, hits, product_vectors, "category")


def text_search(
    requests: DataFrame, documents: DataFrame, k: int = NUM_SEARCH_RESULTS
) -> DataFrame:
    """Return the top ``k`` documents for each request by bag-of-words cosine similarity.

    A document must share at least one word with the query. A category filter that matches no product is ignored.
    """
    documents = materialize(documents)
    queries = _clear_unknown_categories(normalize_search_requests(requests), documents)
    probes = (
        queries.select(*SEARCH_KEYS)
        .distinct()
        .select(
            F.struct(*SEARCH_KEYS).alias("probe"),
            empty_to_null("category").alias("category"),
            words(F.col("query")).alias("features"),
        )
    )
    matches = find_top_matches(
        probes,
        documents.withColumn("features", words(F.col("document"))),
        word_cosines,
        k,
    )
    hits = matches.select(
        "probe.*",
        "rank",
        "productid",
        (F.round("grade", -6) / 1e9).alias("similarity_score"),
    )
    return _build_search_results(
        queries, hits, documents, "name", "category", "price_tier"
    )


def search_with_encoder(
    requests: DataFrame, index: DataFrame, encoder: Encoder, k: int = NUM_SEARCH_RESULTS
) -> DataFrame:
    """Search a stored ``index`` with free-text requests. ``encoder`` must be the one that built the index."""
    queries = _clear_unknown_categories(normalize_search_requests(requests), index)
    query_vectors = materialize(encoder(queries.select("query").distinct(), "query"))
    hits = similar_products(queries, query_vectors, index, k)
    return _build_search_results(queries, hits, index, "name", "category", "price_tier")


def _clear_unknown_categories(queries: DataFrame, products: DataFrame) -> DataFrame:
    known_categories = (
        products.select("category").distinct().withColumn("known", F.col("category"))
    )
    return (
        lookup(queries, known_categories, ["category"])
        .withColumn("category", null_to_empty("known"))
        .drop("known")
    )


def _build_search_results(
    queries: DataFrame, hits: DataFrame, products: DataFrame, *product_columns: str
) -> DataFrame:
    """Enrich the hits for each distinct search with product columns and join them back to the original requests."""
    enriched_hits = lookup(
        hits,
        products.select("productid", F.struct(*product_columns).alias("product")),
        ["productid"],
        "inner",
    )
    results = lookup(queries, enriched_hits, SEARCH_KEYS, "inner")
    return results.select(
        "call_id", "rank", "productid", "product.*", "similarity_score"
    )
