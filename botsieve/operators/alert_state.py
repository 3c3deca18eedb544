"""The alert table as an upserting, expiring store, rebuilt from its write log.

The write log holds ``ip, datets, reason, written_at, ttl_seconds``.  An alert
is identified by (ip, datets, reason), a NULL reason (combined detectors) being
a value of its own.  The last write of an alert wins; its time-to-live runs
from that write, and a NULL or 0 TTL never expires.  Every reduction here is a
grouping on the alert key with map-side combine, so replays of one alert are
folded inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.timecols import alert_time_text as _time_text
from botsieve.functions.timecols import epoch_day

ALERT_KEY = ["ip", "datets", "reason"]


def expires_at(written_at: Column | str = "written_at", ttl_seconds: Column | str = "ttl_seconds") -> Column:
    """written_at + ttl_seconds, or NULL (never) when the TTL is NULL or 0."""
    w = F.col(written_at) if isinstance(written_at, str) else written_at
    t = F.col(ttl_seconds) if isinstance(ttl_seconds, str) else ttl_seconds
    return F.when(t != 0, F.timestamp_micros(F.unix_micros(w) + t.cast("long") * 1_000_000))


def _as_of(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def current_state(log: DataFrame, as_of=None) -> DataFrame:
    """One row per alert from its winning write, with ``expires_at`` and ``writes``.

    Only writes at or before ``as_of`` count when it is given.  Among writes
    with the same latest ``written_at``, the one expiring last wins.
    """
    if as_of is not None:
        log = log.where(F.col("written_at") <= _as_of(as_of))
    return _last_writes(log.withColumn("writes", F.lit(1)))


def merged_state(state: DataFrame, writes: DataFrame) -> DataFrame:
    """A state of :func:`current_state` brought up to date with new ``writes``: the state of both logs together."""
    columns = [*ALERT_KEY, "written_at", "ttl_seconds", "writes"]
    return _last_writes(state.select(columns).union(writes.withColumn("writes", F.lit(1)).select(columns)))


def _last_writes(log: DataFrame) -> DataFrame:
    never = F.coalesce(F.col("ttl_seconds"), F.lit(0)) == 0
    latest = log.groupBy(*ALERT_KEY).agg(
        F.max(F.struct(F.col("written_at"), never.alias("never"), expires_at().alias("expires_at"),
                       F.col("ttl_seconds"))).alias("last"),
        F.sum("writes").alias("writes"),
    )
    return latest.select(
        *ALERT_KEY, "last.written_at", "last.ttl_seconds", "last.expires_at", "writes"
    )


def active_alerts(log: DataFrame, as_of) -> DataFrame:
    """Alerts in force at ``as_of``: their winning write has not expired by then."""
    state = current_state(log, as_of)
    live = F.col("expires_at").isNull() | (F.col("expires_at") > _as_of(as_of))
    return state.where(live).select(*ALERT_KEY, "written_at", "expires_at")


def replayed_alerts(log: DataFrame) -> DataFrame:
    """Alerts written at least twice, with exact repeats, first/last write and the TTLs used."""
    per_row = log.groupBy(*ALERT_KEY, "written_at", "ttl_seconds").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(*ALERT_KEY)
        .agg(
            F.sum("n").alias("writes"),
            F.sum(F.col("n") - 1).alias("exact_repeats"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
            F.sort_array(F.collect_set("ttl_seconds")).alias("ttls"),
        )
        .where(F.col("writes") >= 2)
    )


def alerts_per_day(log: DataFrame) -> DataFrame:
    """Per (UTC day of datets, reason): distinct alerts, distinct addresses, writes.

    Three aggregations, each combined map-side: by alert, by address, by day.
    """
    day = epoch_day(F.unix_seconds("datets")).alias("day")
    per_alert = log.groupBy(day, "reason", "ip", "datets").agg(F.count(F.lit(1)).alias("writes"))
    per_ip = per_alert.groupBy("day", "reason", "ip").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("writes").alias("writes")
    )
    return per_ip.groupBy("day", "reason").agg(
        F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("ips"), F.sum("writes").alias("writes")
    )


def repeat_offenders(log: DataFrame, min_windows: int = 3) -> DataFrame:
    """Addresses flagged in at least ``min_windows`` distinct windows.

    Reason sets are collected per window (at most the distinct reason codes)
    and then as a set of sets, so no buffer grows with an address's windows.
    """
    per_window = log.groupBy("ip", "datets").agg(F.collect_set("reason").alias("reasons"))
    return (
        per_window.groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"),
            F.min("datets").alias("first_alert"),
            F.max("datets").alias("last_alert"),
        )
        .where(F.col("windows") >= min_windows)
    )


def alert_time_text(log: DataFrame) -> DataFrame:
    """Alert rows with ``datets_text``: UTC, ``yyyy-MM-dd'T'HH:mm:ss``, as sent to the store."""
    return log.select("ip", "datets", _time_text("datets").alias("datets_text"))


def new_alerts(candidates: DataFrame, log: DataFrame, as_of, time_col: str = "date") -> DataFrame:
    """Combined-detector candidates (ip, ``time_col``) not already in force in the store.

    An anti-join on (ip, datets) against the NULL-reason alerts active at ``as_of``.
    """
    present = active_alerts(log, as_of).where(F.col("reason").isNull()).select("ip", "datets")
    fresh = candidates.select("ip", F.col(time_col).alias("datets"))
    return fresh.join(present, ["ip", "datets"], "left_anti")
