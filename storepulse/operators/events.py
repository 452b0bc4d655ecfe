"""Build recommendation events and serialize them as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import format_utc_seconds
from storepulse.functions.nulls import filled
from storepulse.functions.payloads import to_json_payload
from storepulse.operators.requests import extract_tool_calls
from storepulse.sources import schemas

# Agent types: the three built-in publishers, and the default for external clients.
PERSONALIZATION = "personalization"
MERCHANDISING = "merchandising"
FULL_CAMPAIGN = "full_crew"
EXTERNAL_CLIENT = "mcp-client"

# Sentinel user id for store-wide reports.
STORE_USER_ID = 0


def to_run_events(
    recommendations: DataFrame, agent_type: str, run_key: str
) -> DataFrame:
    """Convert rows of ``userid`` and ``recommendation`` to events by adding run metadata.

    ``run_id`` is derived deterministically from the run, the user and any ``call_id``, so it is stable across retries.
    """
    digest = F.sha2(
        F.concat_ws(
            "/",
            F.lit(agent_type),
            F.lit(run_key),
            "userid",
            _call_id_or_null(recommendations),
        ),
        256,
    )
    return recommendations.withColumns(
        {
            "agent_type": F.lit(agent_type),
            "run_id": F.concat(
                F.lit(agent_type.replace("_", "-") + "-"), digest.substr(1, 12)
            ),
            "published_at": format_utc_seconds(F.current_timestamp()),
        }
    )


def with_store_user_id(report: DataFrame) -> DataFrame:
    """Set ``userid`` to ``STORE_USER_ID`` on a store-wide report."""
    return report.withColumn("userid", F.lit(STORE_USER_ID).cast("long"))


def to_client_events(recommendations: DataFrame, sent_at: Column) -> DataFrame:
    """Convert external client recommendations to events with a null ``run_id``. Clients may set their own agent type."""
    return recommendations.withColumns(
        {
            "agent_type": F.coalesce("agent_type", F.lit(EXTERNAL_CLIENT)),
            "run_id": F.lit(None).cast("string"),
            "published_at": format_utc_seconds(sent_at),
        }
    )


def parse_publish_calls(tool_calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split external publish calls into valid events and rejected calls missing ``userid`` or ``recommendation``."""
    calls = extract_tool_calls(
        tool_calls, "publish", "called_at", "userid", "agent_type", "recommendation"
    )
    is_valid = filled("userid", "recommendation")
    return to_client_events(calls.where(is_valid), F.col("called_at")), calls.where(
        ~is_valid
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize events as JSON messages keyed by user id, keeping the ``recommendations`` table's payload columns."""
    message = to_json_payload(
        *schemas.RECOMMENDATION_PAYLOAD.names, F.col("published_at").alias("timestamp")
    )
    return events.select(
        *schemas.RECOMMENDATION_PAYLOAD.names,
        "published_at",
        _call_id_or_null(events).alias("call_id"),
        F.col("userid").cast("string").alias("msg_key"),
        message.alias("msg_value"),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Deserialize the messages produced by ``encode_events``."""
    event = F.from_json("msg_value", schemas.RECOMMENDATION, {"mode": "FAILFAST"})
    events = messages.withColumn("event", event).select("call_id", "msg_key", "event.*")
    return events.withColumnRenamed("timestamp", "published_at")


def _call_id_or_null(events: DataFrame) -> Column:
    return F.col("call_id") if "call_id" in events.columns else F.lit(None).cast("long")
