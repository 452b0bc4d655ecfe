"""Jobs that train a model on the store's own data and run batch inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.learning import classify
from storepulse.learning.clusters import cluster_products_by_style
from storepulse.learning.next_products import recommend_next_products
from storepulse.learning.text_encoder import TextEncoder
from storepulse.plans.search import product_documents
from storepulse.sources.sinks import KeyedTable
from storepulse.sources.tables import read_table, read_tables
from storepulse.workspace import materialize, resolve_output_folder


def learned_product_embeddings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a text encoder on the catalog, save it as ``text_encoder``, and write ``product_embeddings``."""
    output = resolve_output_folder(spark, output)
    documents = materialize(
        product_documents(spark, source).select("productid", "document")
    )
    encoder = TextEncoder.fit(documents, "document")
    encoder.save(spark, f"{output}/text_encoder")
    return KeyedTable(spark, f"{output}/product_embeddings").replace(
        encoder(documents, "document").drop("document")
    )


def learned_product_category(spark: SparkSession, source: str) -> DataFrame:
    """Predict each product's category from its text, so products with no inventory record need no default category."""
    return classify.predict_product_category(
        *read_tables(spark, source, "product_metadata", "inventory")
    )


def learned_price_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Predict price sensitivity from browsing, so that shoppers can get recommendations before their first order."""
    return classify.price_sensitivity(
        *read_tables(spark, source, "clickstream", "cart_updates", "inventory")
    )


def learned_purchase_propensity(spark: SparkSession, source: str) -> DataFrame:
    """Score the likelihood of a purchase within an hour of each session, to prioritise which shoppers to target."""
    return classify.predict_purchase_propensity(
        *read_tables(spark, source, "clickstream", "cart_updates")
    )


def learned_user_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend the top ten unseen products for each shopper, based on all shoppers' browsing history."""
    return recommend_next_products(read_table(spark, source, "clickstream"))


def product_vector_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Group products into up to 20 style clusters by their embeddings."""
    return cluster_products_by_style(read_table(spark, source, "product_vectors"))
