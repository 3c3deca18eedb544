"""A live board of attacks: back-to-back flagged windows of an address, joined while they happen.

The board follows the alert table of the guarded detector.  Each address with an attack going on keeps its
current incident in state; a timer drops it once no further window can join.  Every change of an incident
is appended to a table, whose latest version of each incident is the board.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from botsieve.streaming.guarded import ALERTS, note_horizon, read_horizon, run_guarded_detector
from botsieve.streaming.stateful import start_table_stream

if TYPE_CHECKING:
    import pandas as pd

WINDOW_SECONDS = 300
INCIDENTS = "ip string, incident_start timestamp, incident_end timestamp, windows long, events long, peak_events long"
STATE = "first long, last long, windows long, events long, peak long"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class JoinWindows(StatefulProcessor):
    """Joins an address's flagged windows, which come in order of time from one micro-batch to the next."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.current = handle, handle.getValueState("current", STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        import pandas as pd  # only where the board runs

        windows = pd.concat(rows).sort_values("start")
        changed, now = {}, self.current.get()
        for start, events in zip(windows["start"].tolist(), windows["events"].tolist()):
            first, last, count, total, peak = now if now and now[1] == start else (start, start, 0, 0, 0)
            now = changed[first] = (first, last + WINDOW_SECONDS, count + 1, total + events, max(peak, events))
        self.current.update(now)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(now[1] * 1000)
        yield pd.DataFrame([(key[0], *incident) for incident in changed.values()], columns=["ip", *(c.split()[0] for c in STATE.split(", "))])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.current.clear()
        return iter(())

    def close(self) -> None:
        pass


def incident_changes(alerts: DataFrame) -> DataFrame:
    """Every change of an incident in a stream of flagged windows (``ip, date, events``), as its new version."""
    windows = alerts.withWatermark("date", "0 seconds").select("ip", "date", F.unix_seconds("date").alias("start"), "events")
    joined = windows.groupBy("ip").transformWithStateInPandas(JoinWindows(), f"ip string, {STATE}", "Append", "EventTime")
    return joined.select("ip", F.timestamp_seconds("first").alias("incident_start"), F.timestamp_seconds("last").alias("incident_end"),
                         "windows", "events", F.col("peak").alias("peak_events"))


def start_board(spark: SparkSession, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``folder``/incidents up to date with ``folder``/alerts; a restart goes on with the open incidents."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKSDB)  # the store that timers need; a started query keeps its settings
    try:
        changes = incident_changes(spark.readStream.schema(ALERTS).parquet(f"{folder}/alerts"))
        return start_table_stream(changes, f"{folder}/incidents", f"{folder}/checkpoints/incidents", f"incidents in {folder}", trigger)
    finally:
        spark.conf.set(setting, before)


def read_board(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every incident, and whether its next window could still join (``open``)."""
    latest = spark.read.schema(INCIDENTS).parquet(f"{folder}/incidents").groupBy("ip", "incident_start").agg(
        F.max(F.struct("windows", "incident_end", "events", "peak_events")).alias("last"))
    known = latest.select("ip", "incident_start", "last.*").crossJoin(F.broadcast(read_horizon(spark, folder)))  # a single row
    still = F.unix_seconds("incident_end") + WINDOW_SECONDS > F.unix_seconds("horizon")
    return known.select("ip", "incident_start", "incident_end", "windows", "events", "peak_events", still.alias("open"))


def drain_board(spark: SparkSession, path: str, folder: str, **options) -> DataFrame:
    """Run detector and board over all messages landed so far; returns the board."""
    detector, quarantine = run_guarded_detector(spark, path, folder, **options)
    for query in (detector, quarantine):
        query.awaitTermination()
    note_horizon(spark, folder, detector)
    start_board(spark, folder, {"availableNow": True}).awaitTermination()
    return read_board(spark, folder)
