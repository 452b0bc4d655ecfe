"""Jobs that build the search indexes and serve search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import documents, search, vector_index
from storepulse.operators.documents import Encoder
from storepulse.operators.requests import extract_tool_calls
from storepulse.sources import schemas
from storepulse.sources.sinks import KeyedTable
from storepulse.sources.tables import read_table, read_tables
from storepulse.workspace import resolve_output_folder


def get_index_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output folder's search index table, shared by batch rebuilds, streaming upserts and searches."""
    return KeyedTable(
        spark, f"{output}/product_index", ["productid"], schemas.INDEX_ENTRY
    )


def enriched_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest metadata per product, enriched with category, prices and price tier."""
    return documents.enrich_products(
        *read_tables(spark, source, "product_metadata", "inventory")
    )


def product_documents(spark: SparkSession, source: str) -> DataFrame:
    """Build a search document for each product with metadata."""
    return documents.build_product_documents(enriched_products(spark, source))


def product_index_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    encoder: Encoder = documents.hashed_words,
) -> DataFrame:
    """Rebuild ``product_index`` with a document, filter fields and an embedding for each product with metadata."""
    index_table = get_index_table(spark, resolve_output_folder(spark, output))
    return index_table.replace(encoder(product_documents(spark, source), "document"))


def index_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the search index's product count and the categories it covers."""
    return documents.summarize_index(enriched_products(spark, source))


def vector_search(spark: SparkSession, source: str) -> DataFrame:
    """Return the five nearest products in the requested category for each search request, using stored vectors."""
    vector_dfs = read_tables(spark, source, "query_vectors", "product_vectors")
    return search.vector_search(_load_search_requests(spark, source), *vector_dfs)


def text_search(spark: SparkSession, source: str) -> DataFrame:
    """Match each search request against the product document text; no stored query vector is required."""
    return search.text_search(
        _load_search_requests(spark, source), product_documents(spark, source)
    )


def index_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    encoder: Encoder = documents.hashed_words,
) -> DataFrame:
    """Run each search request against the stored index, building it if empty, and write ``search_results``.

    ``encoder`` must match the encoder used to build the index.
    """
    output = resolve_output_folder(spark, output)
    index_table = get_index_table(spark, output)
    if index_table.is_empty():
        product_index_build(spark, source, output, encoder)
    results_df = search.search_with_encoder(
        _load_search_requests(spark, source), index_table.read(), encoder
    )
    return KeyedTable(spark, f"{output}/search_results").replace(results_df)


def approx_vector_search(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the approximate ``vector_index``, run each search request against it and write ``approx_results``."""
    output = resolve_output_folder(spark, output)
    query_vectors_df, product_vectors_df = read_tables(
        spark, source, "query_vectors", "product_vectors"
    )
    index = vector_index.VectorIndex.build(product_vectors_df, f"{output}/vector_index")
    results_df = vector_index.approx_vector_search(
        _load_search_requests(spark, source), query_vectors_df, index
    )
    return KeyedTable(spark, f"{output}/approx_results").replace(results_df)


def approx_product_neighbours(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each product's five approximate nearest neighbours to ``product_neighbours`` for similar-product lists."""
    output = resolve_output_folder(spark, output)
    product_vectors_df = read_table(spark, source, "product_vectors")
    neighbours_df = vector_index.product_neighbours(
        product_vectors_df, f"{output}/neighbour_index"
    )
    return KeyedTable(spark, f"{output}/product_neighbours").replace(neighbours_df)


def _load_search_requests(spark: SparkSession, source: str) -> DataFrame:
    return extract_tool_calls(
        read_table(spark, source, "tool_calls"), "search", *search.SEARCH_KEYS
    )
