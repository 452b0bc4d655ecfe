"""Raw topic messages: decoding, snapshots, tails, health checks and encoding.

A log has the schema of the ``topic_log`` table. A message may be archived more than once; duplicates share the same
partition and offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.functions import payloads
from storepulse.functions.clock import event_time
from storepulse.functions.conditions import any_of
from storepulse.functions.nulls import null_to_empty
from storepulse.functions.text import fill
from storepulse.operators.frames import create_literal_df, union_by_name
from storepulse.operators.joins import lookup
from storepulse.operators.ordered import with_rank
from storepulse.operators.snapshots import get_latest_per_key
from storepulse.settings import TAIL_OFFSETS
from storepulse.sources import schemas
from storepulse.workspace import materialize

LOG_POSITION_COLUMNS = ("log_partition", "log_offset")
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
SKIPPED = "skipped"

# Topics whose messages are full record versions, mapped to the payload field that holds the record key.
KEY_FIELDS = {
    schemas.USER_PROFILE_TOPIC: "userid",
    schemas.PRODUCT_PROFILE_TOPIC: "productid",
    schemas.INVENTORY_TOPIC: "productid",
    schemas.METADATA_TOPIC: "productid",
}

# The fields that consumers of each profile topic depend on.
REQUIRED_FIELDS = {
    schemas.USER_PROFILE_TOPIC: (
        "userid",
        "recent_searches",
        "recent_cart_adds",
        "active_interest_category",
        "intent_window_minutes",
        "price_sensitivity",
        "total_orders",
    ),
    schemas.PRODUCT_PROFILE_TOPIC: (
        "productid",
        "category",
        "stock_trend",
        "demand_score",
        "avg_rating",
    ),
}

# Maximum number of topic partitions, or partition ranges, in the filter pushed down to the tail scan.
_MAX_PUSHDOWN_PARTITIONS = 256
# Maximum number of partitions per topic supported when assigning global offsets.
_MAX_PARTITIONS = 1 << 16


def validate_messages(log: DataFrame, topic: str) -> DataFrame:
    """Validate each message of ``topic`` against the topic's schema. ``log`` must already be deduplicated.

    Every message is returned with a ``status``. Accepted messages have a typed ``payload``, quarantined messages
    keep their raw text and get a ``reason``, and empty messages (tombstones) are marked as skipped.
    """
    schema = schemas.TOPIC_SCHEMAS[topic]
    raw_value = F.col("msg_value")
    fields = {
        field.name: payloads.validate_field(raw_value, F.col("fields"), field)
        for field in schema
    }
    invalid_fields = F.concat_ws(
        ", ", *[F.when(~field.fits, name) for name, field in fields.items()]
    )
    typed_payload = F.struct(
        *[field.value.alias(name) for name, field in fields.items()]
    )
    status = (
        F.when(null_to_empty(raw_value) == "", SKIPPED)
        .when(F.col("fields").isNotNull() & (F.col("misfits") == ""), ACCEPTED)
        .otherwise(QUARANTINED)
    )
    parsed = _with_parsed_fields(log.where(F.col("topic") == topic), schema).withColumn(
        "misfits", invalid_fields
    )

    is_quarantined = F.col("status") == QUARANTINED
    reason = F.when(F.col("misfits") == "", "not one complete JSON object").otherwise(
        fill("wrong type in {misfits}")
    )
    return _with_pushdown_barrier(parsed, "status", status).select(
        "topic",
        *LOG_POSITION_COLUMNS,
        "logged_at",
        "msg_key",
        F.when(is_quarantined, raw_value).alias("msg_value"),
        "status",
        F.when(is_quarantined, reason).alias("reason"),
        F.when(F.col("status") == ACCEPTED, typed_payload).alias("payload"),
    )


def accepted(validated: DataFrame, topic: str) -> DataFrame:
    """Return the accepted messages from ``validate_messages`` as typed rows, adding ``event_time`` for clicks."""
    records = validated.where(F.col("status") == ACCEPTED).select(
        *LOG_POSITION_COLUMNS, "logged_at", "payload.*"
    )
    return (
        records.withColumn("event_time", event_time(F.col("ts")))
        if topic == schemas.CLICK_TOPIC
        else records
    )


def quarantined(validated: DataFrame) -> DataFrame:
    """Return the quarantined messages from ``validate_messages`` with their log position, raw text and reason."""
    return validated.where(F.col("status") == QUARANTINED).drop("status", "payload")


def in_log_order(decoded: DataFrame) -> DataFrame:
    """Make ``log_offset`` a total order across a topic's partitions, as the single-log operators expect."""
    return decoded.withColumn("log_offset", F.struct("log_offset", "log_partition"))


def assign_global_offsets(decoded: DataFrame) -> DataFrame:
    """Assign topic-wide numeric offsets ordered as in ``in_log_order``, keeping the originals as ``topic_offset``."""
    partition = F.col("log_partition")
    range_error = F.raise_error(
        f"partitions must be numbered from 0 to {_MAX_PARTITIONS - 1}"
    )
    global_offset = F.col("log_offset") * _MAX_PARTITIONS + partition
    validated_offset = F.when(
        partition.between(0, _MAX_PARTITIONS - 1), global_offset
    ).otherwise(range_error)
    return decoded.withColumns(
        {"topic_offset": F.col("log_offset"), "log_offset": validated_offset}
    )


def filter_valid_records(
    log: DataFrame, key_fields: Mapping[str, str] = KEY_FIELDS
) -> DataFrame:
    """Keep keyed-topic messages that are a single JSON object with a valid id, and add that id as ``record_key``."""
    raw_value = F.col("msg_value")
    topic = F.col("topic")
    key_schema = schemas.struct(**dict.fromkeys(key_fields.values(), schemas.TEXT))
    parsed = _with_parsed_fields(log.where(topic.isin(*key_fields)), key_schema)
    record_id = F.coalesce(
        *[
            F.when(
                topic == name,
                payloads.extract_record_id(raw_value, F.col("fields"), field),
            )
            for name, field in key_fields.items()
        ]
    )
    keyed = _with_pushdown_barrier(
        parsed, "record_key", payloads.normalize_key(record_id)
    ).drop("fields")
    requires_nonempty_key = topic.isin(schemas.INVENTORY_TOPIC, schemas.METADATA_TOPIC)
    return keyed.where(
        F.col("record_key").isNotNull()
        & ~(requires_nonempty_key & (F.col("record_key") == ""))
    )


def get_latest_records(
    log: DataFrame, key_fields: Mapping[str, str] = KEY_FIELDS
) -> DataFrame:
    """Return the latest valid message for each record key. Invalid messages and tombstones do not delete records."""
    records = filter_valid_records(log, key_fields).select(
        "topic", "record_key", *LOG_POSITION_COLUMNS, "msg_value"
    )
    return get_latest_per_key(
        records, ["topic", "record_key"], F.struct("log_offset", "log_partition")
    )


def get_end_offsets(log: DataFrame) -> DataFrame:
    """Return the offset after the last message in each topic partition."""
    return log.groupBy("topic", "log_partition").agg(
        (F.max("log_offset") + 1).alias("end_offset")
    )


def tail_log(
    log: DataFrame,
    num_offsets: int = TAIL_OFFSETS,
    pushed_partitions: int = _MAX_PUSHDOWN_PARTITIONS,
) -> DataFrame:
    """Return the deduplicated messages in the last ``num_offsets`` offsets of each topic partition.

    Computing the end offsets scans three narrow columns. They are then pushed down as a filter on Parquet
    statistics, so most of the archive is neither read nor shuffled. With more than ``pushed_partitions`` partitions,
    these are grouped into ranges, and each range is filtered by its lowest tail start offset.
    """
    end_offsets = get_end_offsets(log)
    end_offset_rows = end_offsets.take(pushed_partitions + 1)
    ranges = [
        (topic, topic, partition, partition, end)
        for topic, partition, end in end_offset_rows
    ]
    if len(end_offset_rows) > pushed_partitions:
        end_offsets = materialize(
            with_rank(end_offsets, [], ["topic", "log_partition"], "rank")
        )
        by_range = end_offsets.groupBy(
            F.ceil(F.col("rank") * pushed_partitions / end_offsets.count()).alias(
                "range"
            )
        )
        bounds = [
            agg_fn(name)
            for name in ("topic", "log_partition")
            for agg_fn in (F.min, F.max)
        ]
        ranges = by_range.agg(*bounds, F.min("end_offset")).drop("range").collect()
    elif end_offset_rows:
        end_offsets = F.broadcast(
            create_literal_df(log.sparkSession, end_offsets.columns, end_offset_rows)
        )
    topic, partition, offset = map(F.col, ("topic", *LOG_POSITION_COLUMNS))
    tail_filters = [
        topic.between(min_topic, max_topic)
        & partition.between(min_partition, max_partition)
        & (offset >= end - num_offsets)
        for min_topic, max_topic, min_partition, max_partition, end in ranges
    ]
    return (
        lookup(
            log.where(any_of(tail_filters)),
            end_offsets,
            ["topic", "log_partition"],
            "inner",
        )
        .where(F.col("log_offset") >= F.col("end_offset") - num_offsets)
        .select(
            "topic",
            *LOG_POSITION_COLUMNS,
            F.col("end_offset").cast("long"),
            "logged_at",
            "msg_key",
            "msg_value",
        )
        .distinct()
    )


def check_topic_health(log: DataFrame) -> DataFrame:
    """Check that every expected topic has received messages. Only the recommendations topic may be empty."""
    observed = get_end_offsets(
        log.where(F.col("topic").isin(*schemas.TOPIC_SCHEMAS))
    ).select(
        F.lit("offsets").alias("check_name"),
        "topic",
        F.col("end_offset").alias("observed"),
    )
    return _evaluate_checks(
        observed, [("offsets", topic) for topic in schemas.TOPIC_SCHEMAS]
    )


def check_profile_schema(log: DataFrame) -> DataFrame:
    """Check that each profile topic has current records, and that at least one contains every required field."""
    records = get_latest_records(
        log, {topic: KEY_FIELDS[topic] for topic in REQUIRED_FIELDS}
    )
    required = F.coalesce(
        *[
            F.when(F.col("topic") == t, F.lit(list(names)))
            for t, names in REQUIRED_FIELDS.items()
        ]
    )
    is_complete = F.size(F.array_except(required, F.json_object_keys("msg_value"))) == 0
    counts = records.select(
        "topic", F.lit(1).alias("profiles"), is_complete.cast("int").alias("shape")
    )
    observed = counts.unpivot("topic", ["profiles", "shape"], "check_name", "observed")
    return _evaluate_checks(
        observed,
        [
            (check, topic)
            for check in ("profiles", "shape")
            for topic in REQUIRED_FIELDS
        ],
    )


def encode_profiles(profiles: DataFrame, topic: str) -> DataFrame:
    """Serialize profiles as ``topic`` messages: a JSON key containing the id and a JSON value with explicit nulls."""
    return profiles.select(
        payloads.to_json_payload(KEY_FIELDS[topic]).alias("msg_key"),
        payloads.to_json_payload(*schemas.TOPIC_SCHEMAS[topic].names).alias(
            "msg_value"
        ),
    )


def decode_profiles(messages: DataFrame, topic: str) -> DataFrame:
    """Deserialize messages from ``encode_profiles``, appending the profile columns to the message columns."""
    profile = F.from_json(
        "msg_value", schemas.TOPIC_SCHEMAS[topic], {"mode": "FAILFAST"}
    )
    return messages.withColumn("profile", profile).select(
        *messages.columns, "profile.*"
    )


def _with_parsed_fields(log: DataFrame, schema: StructType) -> DataFrame:
    """Add a loosely typed ``fields`` column, which is null unless the message is a single JSON object."""
    raw_value = F.col("msg_value")
    parsed = log.withColumn("fields", payloads.parse_with_sentinel(raw_value, schema))
    return parsed.withColumn(
        "fields", payloads.extract_single_object(raw_value, F.col("fields"))
    )


def _with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator to block predicate pushdown, which would parse the JSON again."""
    return df.withColumn(name, F.explode(F.array(value)))


def _evaluate_checks(
    observed: DataFrame, checks: Sequence[tuple[str, str]]
) -> DataFrame:
    expected = create_literal_df(
        observed.sparkSession, ["check_name", "topic"], checks
    ).withColumn("observed", F.lit(0))
    totals = (
        union_by_name(expected, observed)
        .groupBy("check_name", "topic")
        .agg(F.sum("observed").alias("observed"))
    )
    return totals.withColumn(
        "passed",
        (F.col("observed") > 0) | (F.col("topic") == schemas.RECOMMENDATION_TOPIC),
    )
