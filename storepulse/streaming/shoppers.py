"""Streaming jobs driven by individual user activity: recommendation triggers and cart conversions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.clock import MINUTE_MS, floor_div
from storepulse.functions.nulls import filled
from storepulse.operators import events, recommend
from storepulse.operators.catalog import (
    SEGMENT_KEYS,
    demand_sort_order,
    build_product_catalog,
    get_segment_offers,
)
from storepulse.operators.frames import union_by_name
from storepulse.operators.ordered import top_k_per_group
from storepulse.operators.search import SEARCH_KEYS, similar_products
from storepulse.operators.snapshots import drop_tombstones
from storepulse.settings import CART_ADD, INTENT_WINDOW_MINUTES, PURCHASE
from storepulse.sources import schemas
from storepulse.sources.recommendation_log import RecommendationLog
from storepulse.sources.schemas import LONG, TEXT
from storepulse.sources.sinks import AppendTable, KeyedTable
from storepulse.sources.tables import get_input_version, read_table, read_tables
from storepulse.streaming.runner import Pace, StreamJob, batch_part_name
from storepulse.streaming.stores import TopKStore, SnapshotStore
from storepulse.workspace import cached, run_concurrently, materialize

_OUTCOME_SCHEMA = schemas.struct(userid=LONG, productid=TEXT, basis=TEXT)
_SEARCH_CACHE_SCHEMA = schemas.struct(
    query=TEXT, category=TEXT, vectors_version=TEXT, results=schemas.SEARCH_RESULTS
)
_VECTOR_TABLES = ("query_vectors", "product_vectors")
# Number of salt values: the cart adds for one user, product and time bucket are spread over this many state keys.
_PARALLELISM = 4


def stream_recommendation_trigger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
    new_only: bool = False,
) -> DataFrame:
    """Publish one recommendation per user, on the first profile update that includes their price sensitivity.

    The trigger only identifies the user; the product is chosen from the profiles and vectors stored at that time.
    Users count as served only once their batch commits, so a failed publish is retried on restart. With
    ``new_only``, updates that already exist when the job first starts do not trigger recommendations.
    """
    with StreamJob(spark, source, output, pace) as job:
        name = "recommendation_trigger"
        start_offset_table = AppendTable(spark, job.path("_checkpoints/trigger_start"))
        if new_only and not job.has_started(name):
            start_offset_table.append(
                read_table(spark, source, "user_profile_log").agg(
                    F.max("log_offset").alias("last")
                ),
                name,
            )
        last_skipped_offset = (
            start_offset_table.read().first()["last"]
            if start_offset_table.parts()
            else None
        )
        is_watched = (
            F.lit(True)
            if last_skipped_offset is None
            else F.col("log_offset") > last_skipped_offset
        )
        changelogs = job.read_in_order("user_profile_log"), job.read_in_order(
            "product_profile_log"
        )
        trigger = RecommendationTrigger(job, name, *changelogs, is_watched)
        trigger.start()
    return trigger.served()


class RecommendationTrigger:
    """Streaming query that serves each user once, on their first eligible update that matches ``is_watched``.

    It maintains the current profiles, each segment's fallback product and a cache of search results. A batch
    therefore reads only the triggered users and a few products for each, and reads the vectors only on a cache miss.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        user_log_df: DataFrame,
        product_log_df: DataFrame,
        is_watched: Column,
    ):
        self._job = job
        self._name = name
        self._is_watched = is_watched
        self.users = SnapshotStore(
            job, f"{name}_users", "userid", drop_tombstones(user_log_df)
        )
        self._products = SnapshotStore(
            job, f"{name}_products", "productid", drop_tombstones(product_log_df)
        )
        self._fallbacks = TopKStore(
            self._products,
            SEGMENT_KEYS,
            demand_sort_order(),
            1,
            lambda df: get_segment_offers(build_product_catalog(df)),
        )
        self._searches = KeyedTable(
            job.spark,
            job.path(f"_state/{name}_searches"),
            SEARCH_KEYS,
            _SEARCH_CACHE_SCHEMA,
        )
        offset_type = user_log_df.schema["log_offset"].dataType
        trigger_schema = schemas.struct(
            userid=LONG, trigger_offset=offset_type, trigger_sensitivity=TEXT
        )
        self._triggers = KeyedTable(
            job.spark, job.path(f"{name}s"), ["userid"], trigger_schema
        )
        self._log = RecommendationLog(job.spark, job.output)

    def start(self) -> None:
        self._job.run(
            self._name,
            union_by_name(self.users.feed, self._products.feed),
            "append",
            self._write,
        )

    def current_products(self) -> DataFrame:
        """Return the latest version of each product processed so far."""
        return self._products.table.read()

    def served(self) -> DataFrame:
        """Return each triggered user with the triggering update and their recommendation, if any."""
        decisions_table = self._log.decisions(events.PERSONALIZATION, _OUTCOME_SCHEMA)
        recommendations_df = decisions_table.read(
            [part for part in decisions_table.parts() if part.startswith(self._name)]
        )
        return self._triggers.read().join(recommendations_df, "userid", "left")

    def _write(self, batch_df: DataFrame, batch_id: int) -> bool:
        with cached(batch_df):
            eligible_df = recommend.filter_eligible_users(
                self.users.versions(batch_df)
            ).where(self._is_watched)
            steps = [
                partial(step, batch_df, batch_id)
                for step in (self.users.update, self._update_products)
            ]
            # count() also populates the cache. On a cold cache, each concurrent step would read the changelogs.
            if eligible_df.count():
                steps.append(partial(self._record_triggers, eligible_df, batch_id))
            run_concurrently(self._job.spark, *steps)
        triggered_df = self._triggers.changes(batch_id)
        if not triggered_df.isEmpty():
            run_key = f"{self._name}-{batch_part_name(batch_id)}"
            self._log.publish(
                events.PERSONALIZATION,
                run_key,
                partial(self._decide, triggered_df, batch_id),
            )
        return True

    def _update_products(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._products.update(batch_df, batch_id):
            self._fallbacks.update(batch_id)

    def _record_triggers(self, eligible_df: DataFrame, batch_id: int) -> None:
        updates_df = eligible_df.select("userid", "log_offset", "price_sensitivity")
        first_updates_df = top_k_per_group(
            updates_df, ["userid"], ["log_offset"], 1
        ).drop("rank")
        new_triggers_df = first_updates_df.join(
            self._triggers.matching(updates_df, before=batch_id), "userid", "left_anti"
        )
        self._triggers.upsert(
            new_triggers_df.toDF(*self._triggers.schema.names), batch_id
        )

    def _decide(self, triggered_df: DataFrame, batch_id: int) -> DataFrame:
        users_df = materialize(
            recommend.build_shopper_context(self.users.table.matching(triggered_df))
        )
        # The segment queries and their candidates are small but reused; materialize them to avoid rescanning the users.
        segment_queries_df = materialize(
            users_df.select(*recommend.SEGMENT_QUERY_KEYS).distinct()
        )
        search_results_df = self._search(
            segment_queries_df.select(*SEARCH_KEYS).distinct(), batch_id
        )
        fallbacks_df = (
            self._fallbacks.read()
            .join(segment_queries_df, SEGMENT_KEYS, "left_semi")
            .select("productid")
        )
        candidates_df = materialize(union_by_name(search_results_df, fallbacks_df))
        products_df = materialize(self._products.table.matching(candidates_df))
        similar_df = candidates_df.where(filled("query"))
        return recommend.to_decision_records(
            recommend.with_recommendation_text(
                recommend.pick(users_df, products_df, similar_df)
            )
        )

    def _search(self, queries_df: DataFrame, batch_id: int) -> DataFrame:
        """Return similar products for each query, searching only for those not cached for the current vectors version."""
        spark, source = self._job.spark, self._job.source
        vectors_version = get_input_version(spark, source, *_VECTOR_TABLES)
        cache_hits_df = self._searches.matching(queries_df).where(
            F.col("vectors_version") == vectors_version
        )
        cache_misses_df = materialize(
            queries_df.join(cache_hits_df, SEARCH_KEYS, "left_anti")
        )
        if not cache_misses_df.isEmpty():
            grouped_matches = similar_products(
                cache_misses_df, *read_tables(spark, source, *_VECTOR_TABLES)
            ).groupBy(*SEARCH_KEYS)
            results_df = grouped_matches.agg(
                F.collect_list(F.struct("productid", "similarity_score")).alias(
                    "results"
                )
            )
            cache_entries_df = cache_misses_df.withColumn(
                "vectors_version", F.lit(vectors_version)
            ).join(results_df, SEARCH_KEYS, "left")
            self._searches.upsert(cache_entries_df, batch_id)
        return self._searches.matching(queries_df).select(
            *SEARCH_KEYS, F.inline("results")
        )


def stream_cart_conversion(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Pair each cart add with each purchase that follows within 15 minutes, and append to ``cart_conversions``.

    By default, join state is retained indefinitely. To bound it, pass a ``lateness`` such as '7 days': each row is
    then retained for that long after it is read. Rows that exist at startup are read in one batch, so their matches
    are never missed.
    """
    with StreamJob(spark, source, output, pace) as job:
        conversions_df = cart_conversions(
            job.read_in_order("clickstream"),
            job.read_in_order("cart_updates"),
            lateness,
        )
        table = AppendTable(spark, job.path("cart_conversions"), conversions_df.schema)
        job.run(
            "cart_conversions",
            conversions_df,
            "append",
            lambda df, batch_id: table.append_if_any(df, batch_part_name(batch_id)),
        )
    return table.read()


def cart_conversions(
    clicks_df: DataFrame, carts_df: DataFrame, lateness: str | None = None
) -> DataFrame:
    """Join cart adds to the purchases of the same user and product that follow within the intent window.

    The join key includes a time bucket and a salt (``lane``), so a skewed user and product pair is spread across
    tasks and each add is compared only with the purchases in two buckets.
    """
    window_ms = INTENT_WINDOW_MINUTES * MINUTE_MS
    bucket = floor_div(F.col("ts"), window_ms)
    join_keys = ("userid", "productid", "bucket", "lane")

    def prepare_join_side(
        df: DataFrame, alias: str, *columns: Column | str
    ) -> DataFrame:
        keyed_df = df.where(filled("userid", "productid", "ts")).select(
            "userid", "productid", "log_offset", *columns
        )
        if lateness:
            keyed_df = keyed_df.withColumn(
                "read_at", F.current_timestamp()
            ).withWatermark("read_at", "0 seconds")
        return keyed_df.alias(alias)

    salt = F.pmod(F.hash("log_offset"), F.lit(_PARALLELISM))
    all_salts = F.explode(F.lit(list(range(_PARALLELISM))))
    candidate_buckets = F.explode(F.array(bucket, bucket + 1))
    adds_df = clicks_df.where(F.col("event_type") == CART_ADD)
    purchases_df = carts_df.where(F.col("action") == PURCHASE)
    salted_adds_df = prepare_join_side(
        adds_df, "added", "ts", candidate_buckets.alias("bucket"), salt.alias("lane")
    )
    salted_purchases_df = prepare_join_side(
        purchases_df,
        "bought",
        "ts",
        "price",
        bucket.alias("bucket"),
        all_salts.alias("lane"),
    )

    delay_ms = F.try_subtract("bought.ts", "added.ts")
    join_conditions = [
        *[F.col(f"added.{key}") == F.col(f"bought.{key}") for key in join_keys],
        delay_ms.between(0, window_ms),
    ]
    if lateness:
        read_at = F.col("added.read_at")
        retention = F.expr(f"INTERVAL '{lateness}'")
        join_conditions.append(
            F.col("bought.read_at").between(read_at - retention, read_at + retention)
        )
    return salted_adds_df.join(salted_purchases_df, join_conditions).select(
        F.col("added.log_offset").alias("click_offset"),
        F.col("bought.log_offset").alias("cart_offset"),
        "added.userid",
        "added.productid",
        delay_ms.alias("delay_ms"),
        "price",
    )
