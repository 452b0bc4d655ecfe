"""Jobs and reports on the raw message archive and the profile changelogs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import messages, profiles
from storepulse.operators.frames import union_by_name
from storepulse.operators.snapshots import compact_log
from storepulse.plans.profiles import current_products, current_users
from storepulse.sources import schemas
from storepulse.sources.sinks import KeyedTable
from storepulse.sources.tables import read_table
from storepulse.workspace import cached, run_concurrently, resolve_output_folder


def decode_clickstream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode raw click messages into typed events with an event time, quarantining invalid messages."""
    return _decode_topic(
        spark, source, resolve_output_folder(spark, output), schemas.CLICK_TOPIC
    )


def decode_cart_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode raw cart messages into typed purchases and returns, quarantining invalid messages."""
    return _decode_topic(
        spark, source, resolve_output_folder(spark, output), schemas.CART_TOPIC
    )


def decode_inventory(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode raw inventory messages into typed product versions, quarantining invalid messages."""
    return _decode_topic(
        spark, source, resolve_output_folder(spark, output), schemas.INVENTORY_TOPIC
    )


def decode_product_metadata(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode raw metadata messages into typed versions with text and array fields, quarantining invalid messages."""
    return _decode_topic(
        spark, source, resolve_output_folder(spark, output), schemas.METADATA_TOPIC
    )


def raw_log_to_user_profiles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Transform raw click and cart messages into keyed JSON user profile messages."""
    output = resolve_output_folder(spark, output)
    topic = schemas.USER_PROFILE_TOPIC
    inputs = _decode_topics(
        spark, source, output, schemas.CLICK_TOPIC, schemas.CART_TOPIC
    )
    profile_messages = _write_profiles(
        profiles.live_user_profile(*inputs), output, topic
    )
    return messages.decode_profiles(profile_messages, topic).select(
        "userid", "msg_key", *schemas.USER_PROFILE.names[1:]
    )


def raw_log_to_product_profiles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Transform raw inventory, cart and metadata messages into keyed JSON product profile messages."""
    output = resolve_output_folder(spark, output)
    topic = schemas.PRODUCT_PROFILE_TOPIC
    inputs = _decode_topics(
        spark,
        source,
        output,
        schemas.INVENTORY_TOPIC,
        schemas.CART_TOPIC,
        schemas.METADATA_TOPIC,
    )
    profile_messages = _write_profiles(
        profiles.live_product_profile(*map(messages.in_log_order, inputs)),
        output,
        topic,
    )
    return messages.decode_profiles(profile_messages, topic).select(
        *schemas.PRODUCT_PROFILE.names
    )


def encode_profile_messages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the current user and product profiles as keyed JSON messages, one folder per topic."""
    output = resolve_output_folder(spark, output)

    def export_profiles(current_profiles: DataFrame, topic: str) -> DataFrame:
        plain_key = F.get_json_object(
            "msg_key", f"$.{messages.KEY_FIELDS[topic]}"
        ).alias("plain_key")
        profile_messages = _write_profiles(current_profiles, output, topic)
        return profile_messages.select(
            F.lit(topic).alias("topic"), plain_key, "msg_key", "msg_value"
        )

    export_users = partial(
        export_profiles, current_users(spark, source), schemas.USER_PROFILE_TOPIC
    )
    export_products = partial(
        export_profiles, current_products(spark, source), schemas.PRODUCT_PROFILE_TOPIC
    )
    return union_by_name(*run_concurrently(spark, export_users, export_products))


def profile_log_compaction(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compact both profile changelogs to the latest message per key and write them under ``compacted``."""
    output = resolve_output_folder(spark, output)

    def compact_changelog(entity: str, table_name: str, key: str) -> DataFrame:
        compacted_table = KeyedTable(spark, f"{output}/compacted/{table_name}", [key])
        return compacted_table.replace(
            compact_log(read_table(spark, source, table_name), key)
        ).select(
            F.lit(entity).alias("entity"),
            F.col(key).cast("string").alias("entity_id"),
            "log_offset",
            "logged_at",
            "tombstone",
            "updated_at",
            "rows_removed",
        )

    compact_users = partial(compact_changelog, "user", "user_profile_log", "userid")
    compact_products = partial(
        compact_changelog, "product", "product_profile_log", "productid"
    )
    return union_by_name(*run_concurrently(spark, compact_users, compact_products))


def log_tail(spark: SparkSession, source: str) -> DataFrame:
    """Return the messages in the last 20,000 offsets of every topic partition."""
    return messages.tail_log(read_table(spark, source, "topic_log"))


def latest_record_per_key(spark: SparkSession, source: str) -> DataFrame:
    """Return a snapshot of the raw keyed topics: the latest valid message for each user or product."""
    return messages.get_latest_records(read_table(spark, source, "topic_log"))


def topic_health(spark: SparkSession, source: str) -> DataFrame:
    """Check that every expected topic has messages. This reads no payloads, so it is cheap to run often."""
    return messages.check_topic_health(read_table(spark, source, "topic_log"))


def profile_shape_check(spark: SparkSession, source: str) -> DataFrame:
    """Check that the current user and product profile messages have the fields that consumers require."""
    return messages.check_profile_schema(read_table(spark, source, "topic_log"))


def data_health_check(spark: SparkSession, source: str) -> DataFrame:
    """Check that every expected topic has messages and that current profiles have the required fields."""
    return union_by_name(
        topic_health(spark, source), profile_shape_check(spark, source)
    )


def _decode_topic(
    spark: SparkSession, source: str, output: str, topic: str
) -> DataFrame:
    """Parse a topic once, overwrite its ``quarantine`` and ``decoded`` tables, and return the decoded records."""
    raw_messages = (
        read_table(spark, source, "topic_log").where(F.col("topic") == topic).distinct()
    )
    with cached(messages.validate_messages(raw_messages, topic)) as validated:
        KeyedTable(spark, f"{output}/quarantine/{topic}").replace(
            messages.quarantined(validated)
        )
        decoded = messages.accepted(validated, topic).drop("logged_at")
        return KeyedTable(spark, f"{output}/decoded/{topic}").replace(decoded)


def _decode_topics(
    spark: SparkSession, source: str, output: str, *topics: str
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        *[partial(_decode_topic, spark, source, output, topic) for topic in topics],
    )


def _write_profiles(current_profiles: DataFrame, output: str, topic: str) -> DataFrame:
    table = KeyedTable(
        current_profiles.sparkSession, f"{output}/messages/{topic}", ["msg_key"]
    )
    return table.replace(messages.encode_profiles(current_profiles, topic))
