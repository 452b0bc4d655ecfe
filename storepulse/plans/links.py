"""Reports on the graph of similar-product links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import links
from storepulse.sources.tables import read_table


def product_families(spark: SparkSession, source: str) -> DataFrame:
    """Group products into families, the connected components of the link graph."""
    return links.find_product_families(*_load_link_graph(spark, source))


def product_link_rank(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's PageRank in the link graph, a merchandising signal that requires no order data."""
    return links.compute_pagerank(*_load_link_graph(spark, source))


def in_stock_substitutes(spark: SparkSession, source: str) -> DataFrame:
    """Find the nearest in-stock product in the link graph for each sold-out product."""
    return links.find_in_stock_substitutes(
        *_load_link_graph(spark, source), read_table(spark, source, "inventory")
    )


def _load_link_graph(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return links.build_link_graph(read_table(spark, source, "product_metadata"))
