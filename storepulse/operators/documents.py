"""Build the search index: a text document, filter fields and an embedding for each product with metadata."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import rules
from storepulse.functions.money import two_decimals
from storepulse.functions.nulls import null_to_empty, null_to_false, null_to_zero
from storepulse.functions.text import fill, words
from storepulse.operators.snapshots import get_latest_products
from storepulse.settings import DEFAULT_CATEGORY

# An encoder adds an ``embedding`` column computed from the given text column.
Encoder = Callable[[DataFrame, str], DataFrame]

METADATA_COLUMNS = ("name", "description", "attributes", "avg_rating")
INVENTORY_COLUMNS = ("category", "price", "sale_price", "on_sale")

# Search document template. Price and category are included in the text so that queries can match on them.
DOCUMENT_TEMPLATE = "{name}: {description}. Category: {category}. Price tier: {price_tier}. {sale} Attributes: {attributes}."
SALE_SENTENCE = "On sale at ${sale_price} (from ${price})."
PRICE_SENTENCE = "Priced at ${price}."

HASHED_DIMENSIONS = 256


def enrich_products(metadata: DataFrame, inventory: DataFrame) -> DataFrame:
    """Left-join each product's latest metadata with the category and prices from its latest inventory record."""
    latest_metadata = get_latest_products(
        metadata, *METADATA_COLUMNS, keep_blank_id=False
    )
    latest_inventory = get_latest_products(
        inventory, *INVENTORY_COLUMNS, keep_blank_id=False
    )
    return with_index_defaults(
        latest_metadata.join(latest_inventory, "productid", "left")
    )


def with_index_defaults(products: DataFrame) -> DataFrame:
    """Fill null metadata and inventory fields with defaults, and add ``price_tier``."""
    return products.select(
        "productid",
        null_to_empty("name").alias("name"),
        null_to_empty("description").alias("description"),
        F.coalesce(
            F.array_compact("attributes"), F.array().cast("array<string>")
        ).alias("attributes"),
        null_to_zero("avg_rating").alias("avg_rating"),
        F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("category"),
        null_to_zero("price").alias("price"),
        "sale_price",
        null_to_false("on_sale").alias("on_sale"),
        rules.price_tier(null_to_zero("price")).alias("price_tier"),
    )


def build_product_documents(enriched_products: DataFrame) -> DataFrame:
    """Build each enriched product's search ``document``, along with the fields used to filter and display results."""
    formatted_prices = {
        name: two_decimals(F.col(name)) for name in ("price", "sale_price")
    }
    is_discounted = F.col("on_sale") & (F.col("sale_price") != 0)
    price_text = F.when(
        is_discounted, fill(SALE_SENTENCE, **formatted_prices)
    ).otherwise(fill(PRICE_SENTENCE, **formatted_prices))
    document = fill(
        DOCUMENT_TEMPLATE, sale=price_text, attributes=F.array_join("attributes", ", ")
    )
    return enriched_products.select(
        "productid",
        "name",
        "category",
        "price_tier",
        "avg_rating",
        document.alias("document"),
    )


def hashed_words(
    df: DataFrame, column: str, dimensions: int = HASHED_DIMENSIONS
) -> DataFrame:
    """Embed text as L2-normalized term frequencies hashed into ``dimensions`` buckets. This is the default encoder.

    It needs no model or training, runs in the JVM, and produces the same vector for a given text in every batch.
    """
    term_frequencies = HashingTF(
        inputCol="_words", outputCol="_counts", numFeatures=dimensions
    ).transform(df.withColumn("_words", words(null_to_empty(column))))
    normalized = Normalizer(inputCol="_counts", outputCol="_unit").transform(
        term_frequencies
    )
    return normalized.select(
        *df.columns, vector_to_array(F.col("_unit"), "float32").alias("embedding")
    )


def summarize_index(documents: DataFrame) -> DataFrame:
    """Return a single row with the number of indexed products and their distinct categories."""
    category_counts = documents.groupBy("category").count()
    return category_counts.agg(
        null_to_zero(F.sum("count")).alias("products_indexed"),
        F.sort_array(F.collect_list("category")).alias("categories"),
    )
