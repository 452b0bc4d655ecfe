"""Build the current product catalog and determine which products qualify for each shopper segment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import rules
from storepulse.functions.money import numeric_sort_key, distance, parse_amount
from storepulse.functions.nulls import (
    filled,
    null_to_empty,
    null_to_false,
    null_to_zero,
)
from storepulse.operators.frames import union_by_name
from storepulse.operators.joins import lookup
from storepulse.operators.ordered import (
    running_sum,
    top_k_per_group,
    with_rank,
    with_running,
)
from storepulse.settings import PRICE_BANDS, NUM_SEARCH_RESULTS
from storepulse.workspace import materialize

SEGMENT_KEYS = ["category", "price_sensitivity"]


def demand_sort_order() -> list[Column]:
    """Return the tie-breaking sort order for products: highest demand first, then product id."""
    return [null_to_zero("demand_score").desc(), F.col("productid")]


def build_product_catalog(products: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert product profiles to catalog rows, adding ``eff_price``: the effective price rounded to the cent."""
    return products.select(
        "productid",
        "name",
        "brand",
        "category",
        null_to_zero("price").alias("price"),
        "sale_price",
        null_to_false("on_sale").alias("on_sale"),
        rules.rounded_effective_price().alias("eff_price"),
        "stock",
        "stock_trend",
        "demand_score",
        "avg_rating",
        *extra_columns,
    )


def with_catalog_position(catalog: DataFrame) -> DataFrame:
    """Add each product's ``position``, ordering by category, then on-sale products first, then demand."""
    ranked = with_rank(
        catalog,
        [],
        [null_to_empty("category"), F.desc("on_sale"), *demand_sort_order()],
        "position",
    )
    return ranked.select("productid", "position", *catalog.drop("productid").columns)


def get_price_qualified_products(catalog: DataFrame) -> DataFrame:
    """Return one row per available product and ``price_sensitivity`` whose price band it falls in."""
    offers = catalog.where(rules.is_available(F.col("stock")))
    offers = offers.withColumn("price_sensitivity", F.explode(F.lit(list(PRICE_BANDS))))
    return offers.where(
        rules.in_price_band(F.col("price_sensitivity"), F.col("eff_price"))
    )


def get_segment_offers(catalog: DataFrame) -> DataFrame:
    """Return the products that qualify for each segment (category and price sensitivity)."""
    return get_price_qualified_products(
        catalog.where(filled("category")).withColumn(
            "demand_score", null_to_zero("demand_score")
        )
    )


def qualified_candidates(catalog: DataFrame) -> DataFrame:
    """Return the offers from ``get_segment_offers`` with each product's ``demand_rank`` within its segment."""
    columns = (
        "price_sensitivity",
        "productid",
        "category",
        "eff_price",
        "stock",
        "demand_score",
    )
    return with_rank(
        get_segment_offers(catalog).select(*columns),
        SEGMENT_KEYS,
        demand_sort_order(),
        "demand_rank",
    )


def segment_supply(shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each segment's shopper count with its qualified products and units in stock."""
    supply = (
        get_segment_offers(catalog)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.count("*").alias("products"),
            F.sum(F.greatest("stock", F.lit(0))).alias("units"),
            F.min("eff_price").alias("lowest_price"),
            F.min(F.struct(-F.col("demand_score"), "productid"))["productid"].alias(
                "top_productid"
            ),
        )
    )
    demand = shoppers.groupBy(*SEGMENT_KEYS).agg(F.count("*").alias("users"))
    return demand.join(supply, SEGMENT_KEYS, "left").fillna(0, ["products", "units"])


def rank_catalog_by_spend(
    catalog: DataFrame, typical_spend: Mapping[str, float], category: str = ""
) -> DataFrame:
    """For each price sensitivity in ``typical_spend``, rank all qualified products by distance from that spend."""
    spend = F.coalesce(
        *[
            F.when(F.col("price_sensitivity") == sensitivity.lower(), float(amount))
            for sensitivity, amount in typical_spend.items()
        ]
    )
    offers = get_price_qualified_products(
        catalog.where(F.col("category") == category) if category else catalog
    )
    price_gaps = offers.where(spend.isNotNull()).select(
        "price_sensitivity",
        "productid",
        "name",
        "category",
        "eff_price",
        distance(numeric_sort_key(F.col("eff_price")), numeric_sort_key(spend)).alias(
            "price_gap"
        ),
        "stock",
        "demand_score",
    )
    ranked = with_rank(
        price_gaps, ["price_sensitivity"], ["price_gap", *demand_sort_order()], "rank"
    )
    ranked = ranked.select(*price_gaps.columns[:2], "rank", *price_gaps.columns[2:])
    return ranked.withColumn("price_gap", F.col("price_gap.value"))


def find_closest_priced_products(
    requests: DataFrame, catalog: DataFrame, k: int = NUM_SEARCH_RESULTS
) -> DataFrame:
    """Return the ``k`` qualified products priced closest to each request's spend, and the total number qualified.

    ``requests`` has ``call_id`` and the raw arguments: ``price_sensitivity``, ``avg_order_price`` as a string, and
    ``category``, where null or '' matches any. To avoid joining each request to all of its products, each segment's
    distinct prices are indexed in ascending order (the ``rung`` column) and each spend is located among them in one
    sorted pass. Only the ``k`` price levels on either side can contain a result.
    """
    parsed_requests = requests.select(
        "call_id",
        null_to_empty("category").alias("category"),
        F.lower("price_sensitivity").alias("price_sensitivity"),
        parse_amount(F.col("avg_order_price")).alias("amount"),
    ).where(F.col("price_sensitivity").isin(*PRICE_BANDS))
    request_keys = [*SEGMENT_KEYS, "amount"]

    category_or_wildcard = F.explode(
        F.array_distinct(F.array(F.lit(""), null_to_empty("category")))
    )
    products = materialize(
        catalog.select("productid", "category", "eff_price", "stock", "demand_score")
    )
    offers = get_price_qualified_products(products).withColumn(
        "category", category_or_wildcard
    )
    totals = offers.groupBy(*SEGMENT_KEYS).agg(F.count("*").alias("qualified_total"))
    price_levels = (
        top_k_per_group(offers, [*SEGMENT_KEYS, "eff_price"], demand_sort_order(), k)
        .groupBy(*SEGMENT_KEYS, "eff_price")
        .agg(
            F.collect_list(F.struct("productid", "eff_price", "demand_score")).alias(
                "leaders"
            )
        )
        .select(
            *SEGMENT_KEYS,
            numeric_sort_key(F.col("eff_price")).alias("amount"),
            "leaders",
        )
    )

    is_price_level = F.col("leaders").isNotNull()
    merged = union_by_name(
        price_levels, parsed_requests.select(*request_keys).distinct()
    )
    indexed = with_running(
        merged,
        SEGMENT_KEYS,
        ["amount", is_price_level],
        inclusive=True,
        rung=running_sum(is_price_level.cast("int")),
    )
    indexed = materialize(indexed)
    neighbor_index = F.explode(F.sequence(F.col("rung") - (k - 1), F.col("rung") + k))
    candidates = lookup(
        indexed.where(~is_price_level).select(
            *request_keys, neighbor_index.alias("rung")
        ),
        indexed.where(is_price_level).select(
            *SEGMENT_KEYS, "rung", F.col("amount").alias("rung_price"), "leaders"
        ),
        [*SEGMENT_KEYS, "rung"],
        "inner",
    ).select(
        *request_keys,
        distance(F.col("rung_price"), F.col("amount")).alias("price_gap"),
        F.inline("leaders"),
    )

    closest_products = lookup(
        top_k_per_group(
            candidates, request_keys, ["price_gap", *demand_sort_order()], k
        ),
        totals,
        SEGMENT_KEYS,
    )
    return lookup(parsed_requests, closest_products, request_keys, "inner").select(
        "call_id",
        "rank",
        "productid",
        "eff_price",
        F.col("price_gap.value").alias("price_gap"),
        "qualified_total",
    )
