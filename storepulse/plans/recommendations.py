"""Jobs that generate and publish recommendations, and reports on published recommendations.

Publishing jobs are idempotent per ``run_key``: rerunning with the same key and output is a retry and publishes no
duplicates. By default the key is derived from the input files, so a rerun on unchanged inputs counts as a retry,
and an interrupted run is completed before a new one starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import audits, events, recommend
from storepulse.operators.backtest import backtest
from storepulse.operators.catalog import (
    SEGMENT_KEYS,
    build_product_catalog,
    get_segment_offers,
)
from storepulse.operators.documents import Encoder, hashed_words
from storepulse.operators.profiles import product_profile_history
from storepulse.operators.promotions import (
    select_promotion_candidates,
    promotion_report,
)
from storepulse.operators.recommend import PICK_COLUMNS, to_decision_records
from storepulse.operators.requests import extract_tool_calls
from storepulse.operators.search import similar_products
from storepulse.plans.profiles import (
    current_products,
    current_users,
    live_product_profile,
    live_user_profile,
)
from storepulse.plans.search import product_index_build
from storepulse.sources.recommendation_log import RecommendationLog
from storepulse.sources.schemas import EVENT_TABLES
from storepulse.sources.sinks import AppendTable, KeyedTable
from storepulse.sources.tables import get_input_version, read_table, read_tables
from storepulse.workspace import (
    run_concurrently,
    materialize,
    materialize_all,
    resolve_output_folder,
)

_VECTOR_TABLES = ("product_vectors", "query_vectors")
_PROFILE_LOG_TABLES = ("user_profile_log", "product_profile_log")


def eligible_users(spark: SparkSession, source: str) -> DataFrame:
    """Return the current profiles of users eligible for recommendations, i.e. with a known price sensitivity."""
    return recommend.filter_eligible_users(current_users(spark, source))


def user_search_queries(spark: SparkSession, source: str) -> DataFrame:
    """Build a short search query for each eligible user from their category, spend and recent behaviour."""
    return recommend.build_shopper_context(current_users(spark, source)).select(
        "userid", *recommend.SEGMENT_QUERY_KEYS
    )


def candidate_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return the search results that pass the guardrails for each distinct user query and segment."""
    segment_queries_df = materialize(
        user_search_queries(spark, source)
        .select(*recommend.SEGMENT_QUERY_KEYS)
        .distinct()
    )
    product_vectors_df, query_vectors_df = read_tables(spark, source, *_VECTOR_TABLES)
    similar_df = similar_products(
        segment_queries_df, query_vectors_df, product_vectors_df
    )
    candidates_df = recommend.find_qualified_candidates(
        similar_df, _load_segment_offers(spark, source)
    )
    matched_df = candidates_df.join(
        segment_queries_df, recommend.SEGMENT_QUERY_KEYS, "left_semi"
    )
    return matched_df.select(
        *recommend.SEGMENT_QUERY_KEYS,
        "productid",
        "similarity_score",
        "eff_price",
        "demand_score",
    )


def best_match(spark: SparkSession, source: str) -> DataFrame:
    """Return the top-ranked qualified candidate for each distinct user query and segment."""
    return recommend.best_match(candidate_overlap(spark, source))


def fallback_picks(spark: SparkSession, source: str) -> DataFrame:
    """Return each segment's fallback product, used when none of its search results passes the guardrails."""
    return recommend.select_fallback_picks(_load_segment_offers(spark, source)).select(
        *SEGMENT_KEYS, "productid", "eff_price", "demand_score"
    )


def recommendation_text(spark: SparkSession, source: str) -> DataFrame:
    """Format each user's recommendation as the five-line text that would be published."""
    text_columns = ("product_line", "price_line", "stock_line", "recommendation")
    return _build_recommendations(
        spark, source, *_load_shoppers_and_products(spark, source)
    ).select("userid", "productid", *text_columns)


def personalized_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Select one product for each eligible user and publish it as a 'personalization' event."""
    log = _log(spark, output)
    input_version = get_input_version(
        spark, source, *_PROFILE_LOG_TABLES, *_VECTOR_TABLES
    )

    def build_decisions() -> DataFrame:
        return to_decision_records(
            _build_recommendations(
                spark, source, *_load_shoppers_and_products(spark, source)
            )
        )

    with log.run("personalized_recommendations", run_key, input_version) as key:
        return log.publish(events.PERSONALIZATION, key, build_decisions).select(
            "userid", *PICK_COLUMNS
        )


def requested_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_key: str | None = None,
    userids: Sequence[int] | None = None,
    campaign: bool = False,
) -> DataFrame:
    """Publish a recommendation for each request that identifies a user, and return all requests with a ``status``.

    Requests come from ``userids`` (numbered from 0) if given, otherwise from the 'user_profile' calls in
    ``tool_calls``. If ``campaign`` is set, publish 'full_crew' events that also include the promotion report.
    """
    log = _log(spark, output)
    agent_type = events.FULL_CAMPAIGN if campaign else events.PERSONALIZATION
    if userids is None:
        requests_df = extract_tool_calls(
            read_table(spark, source, "tool_calls"), "user_profile", "userid"
        )
        requests_version = get_input_version(spark, source, "tool_calls")
    else:
        requests_df = spark.createDataFrame(
            list(enumerate(userids)), "call_id long, userid long"
        )
        requests_version = hashlib.sha256(repr(list(userids)).encode()).hexdigest()[:16]
    responses_table = AppendTable(spark, f"{log.output}/answered_requests/{agent_type}")

    def build_responses() -> DataFrame:
        requested_users_df = current_users(spark, source).join(
            requests_df.select("userid").distinct(), "userid"
        )
        users_df, products_df = materialize_all(
            requested_users_df, current_products(spark, source)
        )
        recommendations_df = _build_recommendations(
            spark, source, recommend.build_shopper_context(users_df), products_df
        )
        if campaign:
            recommendations_df = recommend.with_promotion_report(
                recommendations_df,
                promotion_report(select_promotion_candidates(products_df)),
            )
        return recommend.resolve_recommendation_requests(
            requests_df, users_df, recommendations_df
        )

    job_name = f"requested_{agent_type}" + (
        "" if userids is None else f"-{requests_version}"
    )
    with log.run(
        job_name,
        run_key,
        f"{requests_version}-{get_input_version(spark, source, *_PROFILE_LOG_TABLES, *_VECTOR_TABLES)}",
    ) as key:
        if not responses_table.has(key):
            responses_table.append(build_responses(), key)
        responses_df = responses_table.read([key])
        published_df = log.publish(
            agent_type,
            f"requested-{key}",
            lambda: responses_df.where(F.col("productid").isNotNull()),
        )
    return responses_df.join(
        published_df.select("call_id", "run_id"), "call_id", "left"
    )


def merchandising_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Publish the report on the top three promotion candidates as a single 'merchandising' event."""
    log = _log(spark, output)
    with log.run(
        "merchandising_report",
        run_key,
        get_input_version(spark, source, "product_profile_log"),
    ) as key:
        published_df = _publish_promotions(log, key, current_products(spark, source))
    return published_df.select(
        "userid", "agent_type", "productids", "recommendation", "run_id", "published_at"
    )


def full_campaign(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Publish one event per user with their recommendation and the promotion report, from the same product snapshot."""
    log = _log(spark, output)
    input_version = get_input_version(
        spark, source, *_PROFILE_LOG_TABLES, *_VECTOR_TABLES
    )

    def build_decisions() -> DataFrame:
        shoppers_df, products_df = _load_shoppers_and_products(spark, source)
        report_df = promotion_report(select_promotion_candidates(products_df))
        return recommend.with_promotion_report(
            _build_recommendations(spark, source, shoppers_df, products_df), report_df
        )

    with log.run("full_campaign", run_key, input_version) as key:
        published_df = log.publish(events.FULL_CAMPAIGN, key, build_decisions)
    return published_df.select(
        "userid",
        "agent_type",
        "productid",
        "pick_promoted",
        "promotion",
        "recommendation",
        "run_id",
        "published_at",
    )


def events_to_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Rebuild both profile tables from the event logs, then publish recommendations and promotions."""
    log = _log(spark, output)
    input_version = get_input_version(
        spark, source, *EVENT_TABLES.values(), *_VECTOR_TABLES
    )
    users_df, products_df = _rebuild_profiles(spark, source, log.output)

    def build_decisions() -> DataFrame:
        return to_decision_records(
            _build_recommendations(
                spark, source, recommend.build_shopper_context(users_df), products_df
            )
        )

    with log.run("events_to_recommendations", run_key, input_version) as key:
        picks_df, _ = run_concurrently(
            spark,
            partial(log.publish, events.PERSONALIZATION, key, build_decisions),
            partial(_publish_promotions, log, key, products_df),
        )
    return picks_df.select("userid", *SEGMENT_KEYS, *PICK_COLUMNS, "avg_rating")


def self_indexed_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_key: str | None = None,
    encoder: Encoder = hashed_words,
) -> DataFrame:
    """Publish one recommendation per user using only the four event logs and a search index built from them.

    Both profile tables and the index are rebuilt, and user queries are embedded with the same ``encoder`` as the index.
    """
    log = _log(spark, output)
    input_version = get_input_version(spark, source, *EVENT_TABLES.values())
    (users_df, products_df), index_df = run_concurrently(
        spark,
        partial(_rebuild_profiles, spark, source, log.output),
        partial(product_index_build, spark, source, log.output, encoder),
    )
    output_columns = [
        "userid",
        *recommend.SEGMENT_QUERY_KEYS,
        "similar_ids",
        "similar_scores",
        *PICK_COLUMNS,
    ]

    def build_decisions() -> DataFrame:
        picks_df = recommend.recommend_from_index(
            recommend.build_shopper_context(users_df), products_df, index_df, encoder
        )
        return recommend.with_recommendation_text(picks_df).select(
            *output_columns, "recommendation"
        )

    with log.run("self_indexed_recommendations", run_key, input_version) as key:
        return log.publish(
            events.PERSONALIZATION, f"indexed-{key}", build_decisions
        ).select(*output_columns)


def publish_recommendations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append recommendations submitted by external clients to the log, and return the full log."""
    log = _log(spark, output)
    submitted_df, rejected_df = events.parse_publish_calls(
        read_table(spark, source, "tool_calls")
    )
    rejected_table = KeyedTable(spark, f"{log.output}/rejected_calls", ["call_id"])
    run_concurrently(
        spark,
        partial(log.submit, submitted_df),
        partial(rejected_table.replace, rejected_df),
    )
    return log.read()


def recommendation_format_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate published recommendations against the five-line format, and extract the product and price."""
    return audits.check_advice_format(read_table(spark, source, "recommendations"))


def recommendation_guardrail_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit each personalized recommendation against the profiles as of its publish time."""
    return audits.audit_guardrails(
        *read_tables(spark, source, "recommendations", *_PROFILE_LOG_TABLES)
    )


def recommendation_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute, per agent type, how often users view or purchase their recommended product within a day."""
    return audits.compute_conversion_rates(
        *read_tables(spark, source, "recommendations", "clickstream", "cart_updates")
    )


def recommendation_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Replay the recommender just before each purchase to check if it would pick, allow or exclude that product."""
    clicks_df, cart_updates_df, inventory_df, metadata_df = read_tables(
        spark, source, *EVENT_TABLES.values()
    )
    history_df = materialize(
        product_profile_history(inventory_df, cart_updates_df, metadata_df)
    )
    return backtest(
        clicks_df,
        cart_updates_df,
        history_df,
        *read_tables(spark, source, *_VECTOR_TABLES),
    )


def _build_recommendations(
    spark: SparkSession, source: str, shoppers: DataFrame, products: DataFrame
) -> DataFrame:
    return recommend.with_recommendation_text(
        recommend.recommend(
            shoppers, products, *read_tables(spark, source, *_VECTOR_TABLES)
        )
    )


def _rebuild_profiles(spark: SparkSession, source: str, output: str) -> list[DataFrame]:
    jobs = (live_user_profile, live_product_profile)
    return run_concurrently(
        spark, *[partial(job, spark, source, output) for job in jobs]
    )


def _publish_promotions(
    log: RecommendationLog, run_key: str, products: DataFrame
) -> DataFrame:
    report_df = events.with_store_user_id(
        promotion_report(select_promotion_candidates(products))
    )
    return log.publish(events.MERCHANDISING, run_key, lambda: report_df)


def _log(spark: SparkSession, output: str | None) -> RecommendationLog:
    return RecommendationLog(spark, resolve_output_folder(spark, output))


def _load_segment_offers(spark: SparkSession, source: str) -> DataFrame:
    return get_segment_offers(build_product_catalog(current_products(spark, source)))


def _load_shoppers_and_products(spark: SparkSession, source: str) -> list[DataFrame]:
    """Materialize the current shopper context and product profiles so each changelog is deduplicated only once."""
    return materialize_all(
        recommend.build_shopper_context(current_users(spark, source)),
        current_products(spark, source),
    )
