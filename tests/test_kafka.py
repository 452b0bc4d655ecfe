"""Tests for Kafka reads and writes, using a fake connector that stores topics as local files."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from storepulse.plans.messages import latest_record_per_key
from storepulse.sources import kafka
from storepulse.streaming.forward import stream_to_kafka
from storepulse.streaming.ingest import topic_ingest
from tests.support import START, make_df, rows, write_source_tables


@pytest.fixture
def brokers(spark, tmp_path, monkeypatch) -> str:
    def read_records(options) -> list[tuple]:
        files = sorted(Path(options["kafka.bootstrap.servers"]).iterdir())
        messages = [
            message for file in files for message in json.loads(file.read_text())
        ]
        return [
            (key.encode(), value.encode(), topic, 0, offset, START)
            for offset, (topic, key, value) in enumerate(messages)
            if topic in options["subscribe"].split(",")
            and options["startingOffsets"] == "earliest"
        ]

    class Client:
        def __init__(self, options):
            self.options = options

    class Reader(Client, DataSourceReader):
        def read(self, partition):
            yield from read_records(self.options)

    class StreamReader(Client, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": len(read_records(self.options))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(read_records(self.options)[start["next"] : end["next"]])

    class Writer(Client, DataSourceWriter):
        def write(self, iterator):
            messages = [
                (row.topic, row.key.decode(), row.value.decode()) for row in iterator
            ]
            Path(self.options["kafka.bootstrap.servers"], uuid.uuid4().hex).write_text(
                json.dumps(messages)
            )
            return WriterCommitMessage()

    class FolderBroker(DataSource):
        def schema(self):
            return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(FolderBroker)
    monkeypatch.setattr(kafka, "CONNECTOR", FolderBroker.name())
    (tmp_path / "broker").mkdir()
    return f"kafka://{tmp_path}/broker"


def test_outputs_are_forwarded_once_and_can_be_read_back(
    spark, tmp_path, output, brokers
):
    users = [{"userid": 7, "total_orders": orders} for orders in (1, 2)]
    source = write_source_tables(
        tmp_path,
        user_profile_log=users,
        recommendations=[{"userid": 7, "recommendation": "é"}],
    )
    for _ in range(2):
        stream_to_kafka(spark, source, brokers, output)

    messages_df = kafka.read_topics(
        spark, brokers, ["live-user-profile", "recommendations"], streaming=False
    )
    profile, recommendation = rows(messages_df, "topic", "msg_key", "msg_value")
    assert (profile[1], json.loads(profile[2])["total_orders"]) == ('{"userid":7}', 2)
    assert (recommendation[1], json.loads(recommendation[2])["recommendation"]) == (
        "7",
        "é",
    )
    assert rows(latest_record_per_key(spark, brokers), "topic", "record_key") == [
        ("live-user-profile", "7")
    ]


def test_ingest_reads_from_brokers(spark, brokers):
    clicks = make_df(
        spark,
        "topic_log",
        [{"msg_key": "1", "msg_value": value} for value in ('{"userid": 1}', "[]")],
    )
    kafka.write_topic(clicks, brokers, "clickstream")
    assert ("clickstream", 2, 0, 1, 1) in rows(topic_ingest(spark, brokers))
