"""Connector adapters: options and record shapes (the connectors themselves are not installed)."""

import datetime as dt

import pytest
from botsieve.sources.topic import MESSAGE_SCHEMA, from_kafka_records, kafka_source_options


def test_kafka_source_options():
    assert kafka_source_options("b:9092", ["adlog.actions", "adlog.actions.replay"]) == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "adlog.actions,adlog.actions.replay",
        "startingOffsets": "latest",
    }
    opts = kafka_source_options("b:9092", "adlog.actions", '{"adlog.actions": {"0": 5}}', minPartitions="64")
    assert opts["startingOffsets"] == '{"adlog.actions": {"0": 5}}' and opts["minPartitions"] == "64"


def test_kafka_records_become_messages(spark):
    # a Kafka record made up for the test
    rows = [(b"k", b"{}", "adlog.actions", 3, 1_000_001, dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc), 0)]
    kafka = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )
    messages = from_kafka_records(kafka)
    assert messages.schema == MESSAGE_SCHEMA
    assert messages.first()["msg_offset"] == 1_000_001
