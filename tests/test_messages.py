"""Tests for decoding, quarantining and encoding raw messages. The malformed messages are synthetic."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from storepulse.operators import messages
from storepulse.operators.snapshots import compact_log
from storepulse.plans import messages as jobs
from storepulse.plans.profiles import current_products, current_users
from storepulse.sources.schemas import TABLE_SCHEMAS
from storepulse.sources.sinks import KeyedTable
from storepulse.sources.tables import read_table
from tests.support import make_df, rows, write_source_tables

INVALID_JSON_REASON = "not one complete JSON object"

EXPECTED_REASONS = {
    "{}": None,
    ' {"extra": {"a": [1]}, "Stock": "x"}\n': None,
    '{"on_sale": null, "sizes_available": null, "name": "true", "brand": "[1]"}': None,
    '{"stock": 1} {"stock": 2}': INVALID_JSON_REASON,
    '{"stock": 1}, {"stock": 2}': INVALID_JSON_REASON,
    '{"stock": 1}]': INVALID_JSON_REASON,
    '[{"stock": 1}]': INVALID_JSON_REASON,
    '{"stock": 007}': INVALID_JSON_REASON,
    '{"name": 007}': INVALID_JSON_REASON,
    '{"name": 1.}': INVALID_JSON_REASON,
    '{"price": NaN}': INVALID_JSON_REASON,
    '{"name": "cut': INVALID_JSON_REASON,
    '{"sizes_available": [1': INVALID_JSON_REASON,
    "null": INVALID_JSON_REASON,
    " ": INVALID_JSON_REASON,
    '{"stock": 1.5}': "wrong type in stock",
    '{"stock": 3000000000}': "wrong type in stock",
    '{"stock": ""}': "wrong type in stock",
    '{"price": "NaN", "on_sale": "true"}': "wrong type in price, on_sale",
    '{"price": 1e999}': "wrong type in price",
    '{"name": {"a": 1}, "brand": false}': "wrong type in name, brand",
    '{"sizes_available": [7, "big"]}': "wrong type in sizes_available",
    '{"sizes_available": "[7]"}': "wrong type in sizes_available",
}


def check(spark, topic, values):
    return messages.validate_messages(
        make_df(spark, "topic_log", [{"topic": topic, "msg_value": v} for v in values]),
        topic,
    )


def test_invalid_messages_get_expected_rejection_reason(spark):
    validated = check(spark, "inventory", EXPECTED_REASONS)
    assert (
        dict(
            zip(
                EXPECTED_REASONS,
                [reason for _, reason in rows(validated, "log_offset", "reason")],
            )
        )
        == EXPECTED_REASONS
    )


def test_strings_numbers_and_arrays_are_coerced_to_schema_types(spark):
    value = '{"productid": 12, "name": "\\u00e9\\n", "price": "9.5", "stock": "007", "sizes_available": [9, null, "9"]}'
    decoded = messages.accepted(
        check(spark, "inventory", [value, None, ""]), "inventory"
    )
    columns = ("productid", "name", "price", "stock", "sizes_available")
    assert rows(decoded, *columns) == [("12", "é\n", 9.5, 7, (9, None, 9))]


def test_unquoted_number_in_string_field_is_preserved_verbatim(spark):
    value = r'{"productid": 1e3, "name" : 1.50, "brand": "\"name\": 2.0", "category":-0, "price": 1.50}'
    decoded = messages.accepted(check(spark, "inventory", [value]), "inventory")
    columns = ("productid", "name", "brand", "category", "price")
    assert rows(decoded, *columns) == [("1e3", "1.50", '"name": 2.0', "-0", 1.5)]


def test_string_arrays_accept_numbers_but_reject_nested_values(spark):
    values = [
        json.dumps({"attributes": attributes})
        for attributes in (["a", 1, None], [["a"]], [True], "a")
    ]
    decoded = messages.accepted(
        check(spark, "product-metadata", values), "product-metadata"
    )
    assert rows(decoded, "attributes") == [(("a", "1", None),)]


def test_event_time_is_null_for_out_of_range_timestamp(spark):
    decoded = messages.accepted(
        check(spark, "clickstream", ['{"ts": 253402300800000}', '{"ts": 0}']),
        "clickstream",
    )
    assert rows(decoded.select("ts", F.unix_millis("event_time"))) == [
        (0, 0),
        (253402300800000, None),
    ]


def test_invalid_messages_are_quarantined_with_offset_and_payload(
    spark, tmp_path, output
):
    log = [
        {"topic": "cart-updates", "msg_value": value}
        for value in ('{"userid": 1}', "oops", None)
    ]
    assert (
        jobs.decode_cart_updates(
            spark, write_source_tables(tmp_path, topic_log=log), output
        ).count()
        == 1
    )
    quarantine = KeyedTable(spark, f"{output}/quarantine/cart-updates").read()
    assert rows(quarantine, "log_partition", "log_offset", "msg_value", "reason") == [
        (0, 1, "oops", INVALID_JSON_REASON)
    ]


def test_exported_profiles_round_trip_exactly(spark, messy_store):
    expected = {}
    for topic, load_profiles in (
        ("live-user-profile", current_users),
        ("live-product-profile", current_products),
    ):
        for profile in load_profiles(spark, messy_store).toArrow().to_pylist():
            key_field = messages.KEY_FIELDS[topic]
            key = json.dumps(
                {key_field: profile[key_field]},
                separators=(",", ":"),
                ensure_ascii=False,
            )
            expected[topic, str(profile[key_field])] = (key, profile)
    exported = rows(jobs.encode_profile_messages(spark, messy_store))
    assert len(exported) == len(expected)
    assert {
        (topic, record_key): (key, json.loads(value))
        for topic, record_key, key, value in exported
    } == expected


def test_tail_log_is_unchanged_when_partition_count_exceeds_pushdown_limit(
    spark, messy_store
):
    log = read_table(spark, messy_store, "topic_log")
    assert rows(messages.tail_log(log, 5000, pushed_partitions=2)) == rows(
        messages.tail_log(log, 5000)
    )


def test_tail_log_pushes_down_offset_filter_with_1000_partitions(spark, tmp_path):
    log = [
        {"topic": "t", "log_partition": n, "log_offset": n + step}
        for n in range(1000)
        for step in (0, 5000)
    ]
    tail = messages.tail_log(
        read_table(spark, write_source_tables(tmp_path, topic_log=log), "topic_log"), 10
    )
    assert rows(tail, "log_offset") == [(n + 5000,) for n in range(1000)]
    scans = tail._jdf.queryExecution().sparkPlan().collectLeaves()
    assert "GreaterThanOrEqual(log_offset," in scans.head().metadata().apply(
        "PushedFilters"
    )


def test_log_compaction_is_idempotent(spark, messy_store, output):
    jobs.profile_log_compaction(spark, messy_store, output)
    compacted = KeyedTable(
        spark,
        f"{output}/compacted/user_profile_log",
        schema=TABLE_SCHEMAS["user_profile_log"],
    ).read()
    assert rows(compact_log(compacted, "userid")) == rows(
        compacted.withColumn("rows_removed", F.lit(0))
    )
