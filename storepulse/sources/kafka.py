"""Kafka source and sink for keyed messages. Requires Spark's ``spark-sql-kafka`` package on the cluster."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONNECTOR = "kafka"
SCHEME = "kafka://"


def is_kafka(location: str) -> bool:
    """Return whether ``location`` is a broker URI, such as ``kafka://host1:9092,host2:9092``, rather than a path."""
    return location.startswith(SCHEME)


def read_topics(
    spark: SparkSession,
    location: str,
    topics: Iterable[str],
    streaming: bool = True,
    new_only: bool = False,
) -> DataFrame:
    """Read ``topics`` into the ``topic_log`` schema. ``new_only`` is supported only for streaming reads."""
    reader = (spark.readStream if streaming else spark.read).format(CONNECTOR)
    options = {
        "kafka.bootstrap.servers": location.removeprefix(SCHEME),
        "subscribe": ",".join(topics),
        "startingOffsets": "latest" if new_only else "earliest",
    }
    return _from_kafka_records(reader.options(**options).load())


def write_topic(messages_df: DataFrame, location: str, topic: str) -> None:
    """Write ``msg_key`` and ``msg_value`` rows to a topic with at-least-once delivery."""
    writer = (
        _to_kafka_records(messages_df, topic).write.format(CONNECTOR).mode("append")
    )
    writer.option("kafka.bootstrap.servers", location.removeprefix(SCHEME)).save()


def _from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the ``topic_log`` schema."""
    return records_df.select(
        "topic",
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("logged_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def _to_kafka_records(messages_df: DataFrame, topic: str) -> DataFrame:
    """Convert keyed messages to the schema expected by the Kafka sink."""
    return messages_df.select(
        F.lit(topic).alias("topic"),
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )
