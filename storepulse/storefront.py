"""Ad hoc queries against the stored tables, for use in notebooks or as agent tools.

Each call runs a small Spark query. To process requests in bulk, write them to the ``tool_calls`` table and run the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import catalog, events, search
from storepulse.operators.documents import Encoder, hashed_words
from storepulse.operators.frames import create_literal_df
from storepulse.plans.catalog import product_catalog, sorted_catalog
from storepulse.plans.profiles import active_users, current_products, current_users
from storepulse.plans.recommendations import requested_recommendations
from storepulse.plans.search import get_index_table, product_index_build
from storepulse.sources.recommendation_log import RecommendationLog
from storepulse.sources.sinks import make_timestamped_part_name
from storepulse.workspace import resolve_output_folder


class Storefront:
    """Agent-facing API for reading profiles and the catalog, searching products and publishing recommendations."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None = None,
        encoder: Encoder = hashed_words,
    ):
        self.spark = spark
        self.source = source
        self.output = resolve_output_folder(spark, output)
        self.encoder = encoder

    def user_profile(self, userid: int) -> DataFrame:
        """Return a user's latest profile, or an empty DataFrame. The ID filter is pushed down to the scan."""
        return current_users(self.spark, self.source).where(F.col("userid") == userid)

    def product_profile(self, productid: str) -> DataFrame:
        """Return a product's latest profile, or an empty DataFrame."""
        return current_products(self.spark, self.source).where(
            F.col("productid") == productid
        )

    def active_users(self) -> DataFrame:
        """Return the first ten users who have placed orders."""
        return active_users(self.spark, self.source)

    def catalog(self) -> DataFrame:
        """Return the full catalog, sorted by category, sale status and demand."""
        return sorted_catalog(self.spark, self.source).orderBy("position")

    def qualified_catalog(
        self, price_sensitivity: str, usual_spend: float, category: str = ""
    ) -> DataFrame:
        """Return all products that match a price sensitivity, ranked by proximity to the user's usual spend."""
        products_df = product_catalog(self.spark, self.source)
        return catalog.rank_catalog_by_spend(
            products_df, {price_sensitivity: usual_spend}, category
        ).orderBy("rank")

    def search(self, query: str, category: str = "") -> DataFrame:
        """Return the five products most similar to a free-text query, building the index first if it does not exist."""
        index_table = get_index_table(self.spark, self.output)
        if index_table.is_empty():
            product_index_build(self.spark, self.source, self.output, self.encoder)
        request_df = create_literal_df(
            self.spark, ["call_id", *search.SEARCH_KEYS], [(0, query, category)]
        )
        return (
            search.search_with_encoder(request_df, index_table.read(), self.encoder)
            .drop("call_id")
            .orderBy("rank")
        )

    def recommend(self, *userids: int, campaign: bool = False) -> DataFrame:
        """Publish a recommendation for each user, or report why there is none. With ``campaign``, also publish promotions."""
        return requested_recommendations(
            self.spark,
            self.source,
            self.output,
            make_timestamped_part_name(),
            userids,
            campaign,
        )

    def publish(
        self, userid: int, recommendation: str, agent_type: str = events.EXTERNAL_CLIENT
    ) -> None:
        """Append one recommendation to the log."""
        columns = ["userid", "recommendation", "agent_type"]
        recommendation_df = create_literal_df(
            self.spark,
            columns,
            [(F.lit(userid).cast("long"), recommendation, agent_type)],
        )
        event_df = events.to_client_events(recommendation_df, F.current_timestamp())
        RecommendationLog(self.spark, self.output).append(
            event_df, f"direct-{make_timestamped_part_name()}"
        )
