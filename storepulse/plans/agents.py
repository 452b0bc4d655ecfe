"""Jobs that depend on an external model: a language model for recommendations, or a pretrained sentence encoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.learning.sentence_model import load_sentence_encoder
from storepulse.operators import agents, events
from storepulse.operators.agents import LanguageModel
from storepulse.operators.documents import hashed_words
from storepulse.operators.promotions import promotion_report
from storepulse.operators.recommend import to_decision_records, build_shopper_context
from storepulse.plans.profiles import current_products, current_users
from storepulse.plans.search import index_search, product_index_build
from storepulse.sources.recommendation_log import RecommendationLog
from storepulse.sources.tables import get_input_version
from storepulse.workspace import materialize_all, resolve_output_folder


def semantic_product_search(
    spark: SparkSession, source: str, model_folder: str, output: str | None = None
) -> DataFrame:
    """Embed documents and search requests with a pretrained sentence encoder and run a semantic search."""
    output = resolve_output_folder(spark, output)
    encoder = load_sentence_encoder(spark, model_folder)
    product_index_build(spark, source, output, encoder)
    return index_search(spark, source, output, encoder)


def agent_written_recommendations(
    spark: SparkSession,
    source: str,
    language_model: LanguageModel,
    output: str | None = None,
    run_key: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Generate and publish a search query, qualified product and explanation per shopper using a language model."""
    output = resolve_output_folder(spark, output)
    input_tables = (
        "user_profile_log",
        "product_profile_log",
        "product_metadata",
        "inventory",
    )
    run_key = f"agent-{run_key or get_input_version(spark, source, *input_tables)}"

    def generate_recommendations() -> DataFrame:
        encoder = (
            load_sentence_encoder(spark, model_folder) if model_folder else hashed_words
        )
        index = product_index_build(spark, source, output, encoder)
        snapshots = materialize_all(
            build_shopper_context(current_users(spark, source)),
            current_products(spark, source),
        )
        return to_decision_records(
            agents.generate_agent_advice(*snapshots, index, encoder, language_model)
        )

    return RecommendationLog(spark, output).publish(
        events.PERSONALIZATION, run_key, generate_recommendations
    )


def agent_promotion_advice(
    spark: SparkSession,
    source: str,
    language_model: LanguageModel,
    output: str | None = None,
    run_key: str | None = None,
    shortlist: int | None = None,
) -> DataFrame:
    """Have a language model choose three products to promote, with reason, channel and impact; then publish.

    The model sees the whole catalog in one prompt, or only the most urgent products if you give a ``shortlist``.
    """
    run_key = (
        f"agent-{run_key or get_input_version(spark, source, 'product_profile_log')}"
    )

    def generate_promotions() -> DataFrame:
        selected_products = agents.generate_agent_promotions(
            current_products(spark, source), language_model, shortlist
        )
        return events.with_store_user_id(
            promotion_report(
                selected_products, reason=F.col("reason"), impact=F.col("impact")
            )
        )

    return RecommendationLog(spark, resolve_output_folder(spark, output)).publish(
        events.MERCHANDISING, run_key, generate_promotions
    )
