"""Streaming job that publishes the library's output tables to Kafka."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.events import encode_events
from storepulse.operators.messages import KEY_FIELDS, encode_profiles
from storepulse.operators.snapshots import get_current_profiles
from storepulse.sources import kafka, schemas
from storepulse.streaming.runner import Pace, StreamJob

_TOPIC_BY_TABLE = {
    "user_profile_log": schemas.USER_PROFILE_TOPIC,
    "product_profile_log": schemas.PRODUCT_PROFILE_TOPIC,
    "recommendations": schemas.RECOMMENDATION_TOPIC,
}


def stream_to_kafka(
    spark: SparkSession,
    source: str,
    brokers: str,
    output: str | None = None,
    pace: Pace | None = None,
) -> None:
    """Publish profile updates and recommendations to their Kafka topics as keyed JSON, with at-least-once delivery.

    Write order across tasks is not guaranteed, so only the latest update to each profile in a batch is sent.
    """

    def write_batch(topic: str, batch_df: DataFrame, batch_id: int) -> bool:
        if topic in KEY_FIELDS:
            messages_df = encode_profiles(
                get_current_profiles(batch_df, KEY_FIELDS[topic]), topic
            )
        else:
            messages_df = encode_events(batch_df)
        kafka.write_topic(messages_df, brokers, topic)
        return True

    with StreamJob(spark, source, output, pace) as job:
        for table, topic in _TOPIC_BY_TABLE.items():
            job.run(
                f"forward_{table}",
                job.read(table),
                "append",
                partial(write_batch, topic),
            )
