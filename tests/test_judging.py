"""Dated limits, spans made of panes, and stored summaries of reach, on made-up actions."""

import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from botsieve.plans.bursts import missed_bursts, sliding_counts
from botsieve.plans.dated_limits import LIMITS, judge_by_dated_limits
from botsieve.plans.reach import HOUR, hourly_summaries, reach_between, rolling_reach

ACTIONS = "unix_time long, category_id string, ip string, type string"
START = 1_793_577_600


def at(second):
    return datetime.fromtimestamp(START + second, timezone.utc)


@pytest.fixture(scope="module")
def actions(spark):
    rng = random.Random(2)
    rows = [(START + int(rng.betavariate(2, 2) * 7000), rng.choice(["1", "2", "3", None]), rng.choice(["a", "b", None]), rng.choice(["click", "view", "x"])) for _ in range(900)]
    return spark.createDataFrame([*rows, (None, "1", "a", "click"), (-5, "1", "a", "view"), *rows[:20]], ACTIONS).cache()


def test_a_later_limit_changes_no_earlier_verdict(spark, actions):
    def judged(*limits):
        return {tuple(r) for r in judge_by_dated_limits(actions, spark.createDataFrame(limits, LIMITS)).collect()}

    first, later = ("events", 10.0, at(600)), ("events", 1000.0, at(3600))
    before, after = judged(first), judged(later, first)
    assert before and min(row[1] for row in before) >= at(600).replace(tzinfo=None)
    assert after == {row for row in before if row[1] < at(3600).replace(tzinfo=None)}
    assert not judged(("unknown", 0.0, at(0)))


def test_spans_from_panes_equal_sliding_windows(actions):
    window = F.window(F.timestamp_seconds("unix_time"), "300 seconds", "10 seconds")
    plain = actions.where("ip is not null and unix_time is not null").groupBy("ip", window.alias("w")).agg(
        F.count("*"), F.count_if(F.col("type") == "click"), F.count_if(F.col("type") == "view"), F.count_distinct("category_id"))
    plain = plain.select("ip", F.unix_seconds("w.start"), *plain.columns[2:])
    assert Counter(map(tuple, sliding_counts(actions).drop("ratio").collect())) == Counter(map(tuple, plain.collect()))


def test_a_burst_across_a_boundary_is_missed_by_fixed_windows(spark):
    rows = [(START + 300 + s, "1", "cut", "view") for s in range(-20, 20)] + [(START + s, "1", "whole", "view") for s in range(100, 140)]
    found = missed_bursts(spark.createDataFrame(rows, ACTIONS)).collect()
    assert [(r["ip"], r["peak_events"]) for r in found] == [("cut", 40)]
    assert found[0]["burst_start"] < at(300).replace(tzinfo=None) < found[0]["burst_end"]


def test_summaries_answer_any_span(spark):
    rows = [(START + HOUR * h, "news", f"ip{(h * 700 + i) % 5000}", "view") for h in range(6) for i in range(2000)]
    summaries = hourly_summaries(spark.createDataFrame([*rows, *rows[:50], (None, "news", "x", "view"), (START, None, "x", "view")], ACTIONS))

    def exact(first, last):
        return len({ip for t, _, ip, _ in rows if START + HOUR * first <= t < START + HOUR * last})

    for first, last in ((0, 1), (1, 4), (0, 6)):
        [row] = reach_between(summaries, START + HOUR * first, START + HOUR * last).collect()
        assert row["events"] == 2000 * (last - first) + 50 * (first == 0) and abs(row["ips"] - exact(first, last)) <= 0.1 * exact(first, last)
    rolling = {r["hour"]: r["ips"] for r in rolling_reach(summaries, hours=2).collect()}
    assert len(rolling) == 6 and abs(rolling[at(2 * HOUR).replace(tzinfo=None)] - exact(1, 3)) <= 0.1 * exact(1, 3)
