"""Decoder cases: framing, junk, typing, and the strict decoder's reasons."""

import pytest
from pyspark.sql import functions as F

from botsieve.functions.decode import decode_text, decoded_rows, reject_reason, strip_framing
from botsieve.functions.timecols import alert_time_text, epoch_day, epoch_to_timestamp

# Payloads below, including the truncated, non-JSON and byte-order-mark lines, are made up for the test.
OBJ = '{"unix_time": 1500028835, "category_id": "1000", "ip": "127.0.0.2", "type": "click"}'

CASES = [
    (OBJ, (1500028835, "1000", "127.0.0.2", "click", True), None),
    (OBJ + ",", (1500028835, "1000", "127.0.0.2", "click", True), None),
    (OBJ + "]", (1500028835, "1000", "127.0.0.2", "click", True), None),
    ("[" + OBJ + ",", (1500028835, "1000", "127.0.0.2", "click", True), None),
    ("[" + OBJ + "]", (1500028835, "1000", "127.0.0.2", "click", True), None),
    ("  " + OBJ + ",  ", (1500028835, "1000", "127.0.0.2", "click", True), None),
    ("[]", (None, None, None, None, False), "not_object"),
    ("", (None, None, None, None, False), "not_object"),
    ("null", (None, None, None, None, False), "not_object"),
    ("not json", (None, None, None, None, False), "not_object"),
    ('{"unix_time": 17935', (None, None, None, None, False), "not_object"),
    ("﻿{}", (None, None, None, None, False), "not_object"),
    ("{}", (None, None, None, None, True), "bad_unix_time"),
    ('{"unix_time": 5, "category_id": 1002, "ip": "a", "type": "view"}', (5, "1002", "a", "view", True), None),
    ('{"unix_time": "5", "category_id": 1002, "ip": "a", "type": "view"}', (None, "1002", "a", "view", True), "bad_unix_time"),
    ('{"unix_time": 5.0, "category_id": 1, "ip": "a", "type": "view"}', (None, "1", "a", "view", True), "bad_unix_time"),
    ('{"unix_time": 5, "ip": "a", "type": "view"}', (5, None, "a", "view", True), "no_category"),
    ('{"unix_time": 5, "category_id": null, "ip": "a", "type": "view"}', (5, None, "a", "view", True), "no_category"),
    ('{"unix_time": 5, "category_id": 1, "type": "view"}', (5, "1", None, "view", True), "no_ip"),
    ('{"unix_time": 5, "category_id": 1, "ip": " a ", "type": ""}', (5, "1", " a ", "", True), None),
    ('{"unix_time": 5, "category_id": 1, "ip": "a"}', (5, "1", "a", None, True), "no_type"),
    ('{"unix_time": 5, "category_id": 1.50, "ip": "a", "type": "view"}', (5, "1.50", "a", "view", True), None),
    ('{"x": {"category_id": 7.0}, "unix_time": 5, "category_id": -2e3, "ip": "a", "type": "view"}', (5, "-2e3", "a", "view", True), None),
    ('{"unix_time": 5, "category_id": "1.5", "ip": "a", "type": "view"}', (5, "1.5", "a", "view", True), None),
    ('{"unix_time": 5, "category_id": "true", "ip": "a", "type": "view"}', (5, "true", "a", "view", True), None),
    ('{"unix_time": 5, "category_id": true, "ip": "a", "type": "view"}', (5, "true", "a", "view", True), "no_category"),
    ('{"unix_time": 5, "category_id": [1], "ip": "a", "type": "view"}', (5, "[1]", "a", "view", True), "no_category"),
    ('{"unix_time": 5, "category_id": {"a":1}, "ip": "a", "type": "view"}', (5, '{"a":1}', "a", "view", True), "no_category"),
    ('{"unix_time": 5, "category_id": "{\\"a\\":1}", "ip": "a", "type": "view"}', (5, '{"a":1}', "a", "view", True), None),
    ('{"type": "VIEW", "ua": "x", "ip": "A:B", "unix_time": 7, "category_id": "1005"}', (7, "1005", "A:B", "VIEW", True), None),
]


@pytest.mark.parametrize("text,fields,reason", CASES)
def test_decode_case(spark, text, fields, reason):
    df = spark.createDataFrame([(text,)], "value string").select(decode_text("value").alias("d"), decode_text("value", strict=True).alias("s"))
    row = df.select("d.unix_time", "d.category_id", "d.ip", "d.type", "d.is_object", reject_reason(F.col("s"))).first()
    assert tuple(row[:5]) == fields
    assert row[5] == reason


def test_binary_payload_and_framing(spark):
    df = spark.createDataFrame([(bytearray(("[" + OBJ + ",").encode()),)], "payload binary")
    assert df.select(strip_framing("payload")).first()[0] == OBJ
    assert df.select(decode_text("payload").alias("d")).first()["d"]["ip"] == "127.0.0.2"


def test_time_columns_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1793577601,), (1793592000,)], "s long")
        got = df.select(
            epoch_day("s").cast("string"), alert_time_text(F.timestamp_seconds("s"))
        ).collect()
        assert [tuple(r) for r in got] == [("2026-11-02", "2026-11-02T00:00:01"), ("2026-11-02", "2026-11-02T04:00:00")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_only_one_whole_object_is_an_action(spark):
    good = '{"unix_time": 1, "category_id": 2, "ip": "a", "type": "view"}'
    # made-up faults: text after the object, a second object, a stray brace, single quotes, a time beyond any date
    texts = [good, good + " xyz", good + good, good + "}", good.replace('"', "'"), good.replace("1,", "10000000000000000,")]
    rows = decoded_rows(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string"), "t", ["i"])
    rows = rows.withColumn("ts", epoch_to_timestamp("unix_time")).withColumn("dt", epoch_day("unix_time")).orderBy("i").collect()
    assert [r["is_object"] for r in rows] == [True, False, False, False, False, True]
    assert [r["ts"] is None for r in rows] == [False, True, True, True, True, True] and rows[5]["dt"] is None
