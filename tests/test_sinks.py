"""Write-side steps: spool ingestion, alert inserts, alert state under replays, offsets, relays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from botsieve.operators.alert_state import current_state
from botsieve.plans.alert_table import insert_new_alerts, merge_alert_writes, read_alert_state

UTC = dt.timezone.utc
# Alert rows, files and payloads in these tests are made up for the test.
OBJ = '{"unix_time": 5, "category_id": 1, "ip": "a", "type": "view"}'


def _log(spark, rows):
    return spark.createDataFrame(rows, "ip string, datets timestamp, reason string, written_at timestamp, ttl_seconds int")


def test_insert_new_alerts_is_idempotent(spark, scratch):
    as_of = dt.datetime(2026, 11, 3, 12, 0, tzinfo=UTC)
    w = dt.datetime(2026, 11, 3, 10, 0, tzinfo=UTC)
    target = os.path.join(scratch, "alert_log")
    _log(spark, [("a", w, None, as_of - dt.timedelta(seconds=100), 600),   # in force
                 ("b", w, None, as_of - dt.timedelta(seconds=700), 600),   # expired
                 ("c", w, "1", as_of - dt.timedelta(seconds=10), 0)]       # other reason
         ).write.parquet(target)
    candidates = spark.createDataFrame([("a", w), ("b", w), ("c", w)], "ip string, date timestamp")
    inserted = insert_new_alerts(candidates, spark.read.parquet(target), target, as_of)
    assert sorted(r["ip"] for r in inserted.collect()) == ["b", "c"]
    again = insert_new_alerts(candidates, spark.read.parquet(target), target, as_of)
    assert again.count() == 0
    assert spark.read.parquet(target).count() == 5


def test_ties_and_expiry(spark):
    t = dt.datetime(2026, 11, 3, 11, 0, tzinfo=UTC)
    log = _log(spark, [("a", t, None, t, 60), ("a", t, None, t, 0), ("a", t, None, t - dt.timedelta(hours=1), 600),
                       ("b", t, None, t, 600), ("b", t, None, t, 60), ("a", t, "2", t, None)])
    state = {(r["ip"], r["reason"]): (r["ttl_seconds"], r["expires_at"], r["writes"]) for r in current_state(log).collect()}
    assert state[("a", None)] == (0, None, 3)
    assert state[("b", None)] == (600, dt.datetime(2026, 11, 3, 11, 10), 2)
    assert state[("a", "2")] == (None, None, 1)


def test_merged_writes_equal_the_whole_log(spark, scratch):
    t = dt.datetime(2026, 11, 3, 11, 0, tzinfo=UTC)
    first = _log(spark, [("a", t, None, t, 60), ("a", t, None, t, 60), ("b", t, "1", t + dt.timedelta(hours=1), 0)])
    second = _log(spark, [("a", t, None, t, 0), ("b", t, "1", t, 600), ("c", t, None, t, None)])
    merge_alert_writes(first, scratch, 0)
    states = [merge_alert_writes(second, scratch, 1).collect() for _ in range(2)]
    whole = current_state(first.union(second)).collect()
    assert sorted(states[0], key=repr) == sorted(states[1], key=repr) == sorted(whole, key=repr)
    assert {r["ip"]: (r["writes"], r["ttl_seconds"]) for r in whole} == {"a": (3, 0), "b": (2, 0), "c": (1, None)}


def test_a_small_batch_rewrites_only_its_buckets(spark, scratch):
    t = dt.datetime(2026, 11, 3, 11, 0, tzinfo=UTC)
    first = _log(spark, [(f"a{i}", t, None, t, 60) for i in range(200)])
    second = _log(spark, [("a7", t, None, t + dt.timedelta(hours=1), 0)])
    merge_alert_writes(first, scratch, 0, buckets=8)
    assert merge_alert_writes(second, scratch, 1).count() == 200
    rewritten = [d for d in os.listdir(f"{scratch}/batch=1") if d.startswith("bucket=")]
    assert len(rewritten) == 1 and len([d for d in os.listdir(f"{scratch}/batch=0") if d.startswith("bucket=")]) == 8
    # a batch that stopped before its version was written stays unseen, and can be merged again
    second.withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{scratch}/batch=2")
    whole = sorted(current_state(first.union(second)).collect(), key=repr)
    assert sorted(read_alert_state(spark, scratch).collect(), key=repr) == whole
    assert merge_alert_writes(first.where("false"), scratch, 2).count() == 200
    merge_alert_writes(first, scratch, 0)
    assert sorted(read_alert_state(spark, scratch).collect(), key=repr) == whole
    with pytest.raises(ValueError, match="batch 8 has not been merged"):
        merge_alert_writes(second, scratch, 9)
