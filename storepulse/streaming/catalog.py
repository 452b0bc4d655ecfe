"""Streaming jobs driven by catalog changes: search index refresh, low-stock alerts and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.nulls import filled
from storepulse.operators import documents, events, promotions
from storepulse.operators.documents import Encoder
from storepulse.operators.frames import union_by_name
from storepulse.operators.snapshots import (
    pack_versions,
    get_latest_per_key,
    latest_version,
    drop_tombstones,
)
from storepulse.operators.stock import low_stock_alerts
from storepulse.plans.search import get_index_table
from storepulse.settings import NUM_PROMOTED_PRODUCTS, PROMOTION_INTERVAL_SECONDS
from storepulse.sources import schemas
from storepulse.sources.recommendation_log import RecommendationLog
from storepulse.sources.schemas import DOUBLE, INT, LONG, TEXT
from storepulse.sources.sinks import AppendTable, KeyedTable
from storepulse.streaming.runner import Pace, StreamJob, batch_part_name
from storepulse.streaming.stores import TopKStore, SnapshotStore
from storepulse.workspace import materialize

_LAST_STOCK_SCHEMA = schemas.struct(productid=TEXT, log_offset=LONG, stock=INT)
_ALERT_SCHEMA = schemas.struct(
    schemas.LOG_POSITION, productid=TEXT, stock=INT, previous_stock=INT, channel=TEXT
)
_PROMOTED_PRODUCT_SCHEMA = schemas.struct(
    rank=INT, productid=TEXT, name=TEXT, stock=INT, demand_score=DOUBLE, channel=TEXT
)


def stream_index_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
    encoder: Encoder = documents.hashed_words,
) -> DataFrame:
    """Upsert ``product_index`` as metadata and inventory change, so that searches never use stale documents.

    Most inventory messages only change the stock level, which is not part of the document; those products are not re-embedded.
    """
    with StreamJob(spark, source, output, pace) as job:
        changes_df = build_document_changes(
            job.read("product_metadata"), job.read("inventory")
        )
        index_table = get_index_table(spark, job.output)

        def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
            documents_df = materialize(batch_df)
            changed_df = documents_df.join(
                index_table.matching(documents_df), documents_df.columns, "left_anti"
            )
            if not changed_df.isEmpty():
                index_table.upsert_once(
                    encoder(changed_df, "document"), batch_part_name(batch_id)
                )
            return True

        job.run("product_index", changes_df, "update", write_batch)
    return index_table.read()


def stream_low_stock_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Append an alert and its channel to ``low_stock_alerts`` whenever a product's stock drops to the low-stock threshold.

    Each product's latest stock level is stored in a table and unioned with its next batch. A per-key stateful
    function would instead send all versions of a hot product through a single task.
    """
    with StreamJob(spark, source, output, pace) as job:
        alerts_table = AppendTable(spark, job.path("low_stock_alerts"), _ALERT_SCHEMA)
        last_stock_table = KeyedTable(
            spark, job.path("last_stock"), ["productid"], _LAST_STOCK_SCHEMA
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
            previous_stock_df = last_stock_table.matching(batch_df, before=batch_id)
            versions_df = union_by_name(batch_df, previous_stock_df)
            # Rows from earlier batches have a null logged_at; they only supply the previous stock level.
            alerts_table.append_if_any(
                low_stock_alerts(versions_df).where(filled("logged_at")),
                batch_part_name(batch_id),
            )
            last_stock_table.upsert(
                get_latest_per_key(
                    versions_df.select(*_LAST_STOCK_SCHEMA.names), ["productid"]
                ),
                batch_id,
            )
            return True

        job.run(
            "low_stock_alerts",
            job.read_in_order("inventory").where(filled("productid")),
            "append",
            write_batch,
        )
    return alerts_table.read()


def stream_promotions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Consume product profile updates and republish the top three promotions, by default every five minutes.

    All products are stored in a table, so when one drops in urgency, any other can replace it however old its last update is.
    Returns the products in the latest report.
    """
    with StreamJob(spark, source, output, pace, PROMOTION_INTERVAL_SECONDS) as job:
        promoted_table = start_promotion_query(
            job, "promotions", job.read("product_profile_log")
        )
    return promoted_table.read(promoted_table.parts()[-1:]).select(
        *_PROMOTED_PRODUCT_SCHEMA.names
    )


def start_promotion_query(
    job: StreamJob,
    name: str,
    product_log_df: DataFrame,
    interval_seconds: float | None = None,
    snapshot_df: DataFrame | None = None,
) -> AppendTable:
    """Start the query that publishes a promotion report per micro-batch, and return the table of promoted products.

    If the whole stored log has already been reduced to the latest version of each product, pass it as ``snapshot_df``.
    The first batch then bootstraps from that snapshot instead of reading and deduplicating the log again.
    """
    versions_df = drop_tombstones(product_log_df).select(
        "productid", "log_offset", "name", "sale_price", *promotions.SIGNAL_COLUMNS
    )
    product_store = SnapshotStore(job, f"{name}_products", "productid", versions_df)
    top_k_store = TopKStore(
        product_store, [], promotions.urgency_sort_order(), NUM_PROMOTED_PRODUCTS
    )
    promoted_table = AppendTable(job.spark, job.path(name), _PROMOTED_PRODUCT_SCHEMA)
    log = RecommendationLog(job.spark, job.output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        part = batch_part_name(batch_id)
        if batch_id == 0 and snapshot_df is not None:
            product_store.table.upsert(
                snapshot_df.select(*versions_df.columns), batch_id
            )
            top_k_store.update(batch_id)
        elif product_store.update(batch_df, batch_id):
            top_k_store.update(batch_id)
        promoted_table.append(
            promotions.select_promotion_candidates(top_k_store.read()), part
        )
        report_df = events.with_store_user_id(
            promotions.promotion_report(promoted_table.read([part]))
        )
        log.publish(events.MERCHANDISING, f"{name}-{part}", lambda: report_df)
        return True

    job.run(
        name,
        product_store.feed,
        "append",
        write_batch,
        interval_seconds=interval_seconds,
    )
    return promoted_table


def build_document_changes(
    metadata_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Build documents for the products updated in each batch. Inventory is held in state until its metadata arrives."""
    versions_df = union_by_name(
        pack_versions(
            metadata_df, "productid", "described", documents.METADATA_COLUMNS
        ),
        pack_versions(
            inventory_df, "productid", "offered", documents.INVENTORY_COLUMNS
        ),
    ).where(F.col("productid") != "")
    latest_df = versions_df.groupBy("productid").agg(
        latest_version("described"), latest_version("offered")
    )
    products_df = latest_df.where(filled("described")).select(
        "productid", "described.*", "offered.*"
    )
    return documents.build_product_documents(documents.with_index_defaults(products_df))
