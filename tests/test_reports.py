"""Traffic and alert reports on a few made-up rows, with the expected rows written out: ties, NULLs and edges."""

import datetime as dt

from botsieve.operators import alert_state as A
from fixtures import actions_frame

HOUR = 1_790_002_800  # starts a UTC hour


def at(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def traffic(spark):
    return actions_frame(spark, [
        (HOUR, "c1", "b", "click"), (HOUR + 3599, "c1", "a", "view"), (HOUR + 3599, None, "B", "view"),
        (HOUR + 3600, "c2", "a", "View"), (HOUR + 3600, "c2", None, None), (None, "c1", "a", "click"), (HOUR - 1, "c1", "a", "click")])


def alert_log(spark):
    day, write = at(HOUR), at(HOUR + 60)
    return spark.createDataFrame(
        [("a", day, None, write, 600), ("a", day, None, write, 600), ("a", day, None, write, None), ("a", day, "1", write, 0),
         ("a", day + dt.timedelta(days=1), "2", write, 0), ("a", day + dt.timedelta(days=2), "1", write, 0), ("b", day, None, write, 0)],
        "ip string, datets timestamp, reason string, written_at timestamp, ttl_seconds int")


def test_alert_reports(spark):
    day, write = at(HOUR), at(HOUR + 60)
    assert rows(A.replayed_alerts(alert_log(spark))) == [("a", day, None, 3, 1, write, write, [600])]
    assert rows(A.repeat_offenders(alert_log(spark))) == [("a", 3, ["1", "2"], day, day + dt.timedelta(days=2))]
    dates = [day.date() + dt.timedelta(days=k) for k in range(3)]
    assert rows(A.alerts_per_day(alert_log(spark))) == rows_of(
        (dates[0], None, 2, 2, 4), (dates[0], "1", 1, 1, 1), (dates[1], "2", 1, 1, 1), (dates[2], "1", 1, 1, 1))


def rows_of(*expected):
    return sorted(expected, key=repr)
