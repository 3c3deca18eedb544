"""A long-running bot detector that wrong clocks, resends and late deliveries cannot mislead.

A message whose event time lies too far from its arrival is set aside before it can move the watermark;
one clock in the future would otherwise close every window at once.  What is left is at most ``ahead`` +
``late`` seconds behind the largest event time seen, and the watermark waits that long, so no message
of a topic read in order of arrival is ever dropped, however the topic is cut into micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botsieve.config import COMBINED_STREAM, CombinedRules
from botsieve.functions.decode import decoded_rows, payload_digest
from botsieve.functions.timecols import epoch_to_timestamp
from botsieve.operators.detectors import flag_profiles
from botsieve.operators.profiles import window_counts
from botsieve.sources.topic import ACTION_TOPIC, stream_from_offsets
from botsieve.streaming.stateful import start_table_stream

ALERTS = "ip string, date timestamp, events long, clicks long, views long"
SET_ASIDE = "topic_partition int, msg_offset long, broker_time timestamp, unix_time long, ip string, payload binary, fault string"


@dataclass(frozen=True)
class ClockGuard:
    """How many seconds an event time may lie after (``ahead``) or before (``late``) the message's arrival."""

    ahead: int = 60
    late: int = 3600

    def fault(self) -> Column:
        """``ahead``, ``late`` or NULL for a row with ``unix_time`` and ``broker_time``."""
        whole = F.unix_seconds("broker_time")  # rounded down; rounded up where a part of a second may count
        next_second = F.unix_seconds(F.timestamp_add("MICROSECOND", F.lit(999_999), "broker_time"))
        return F.when(F.col("unix_time") > whole + self.ahead, "ahead").when(F.col("unix_time") < next_second - self.late, "late")

    def watermark(self) -> str:
        return f"{self.ahead + self.late} seconds"


def judged_messages(messages: DataFrame, guard: ClockGuard = ClockGuard()) -> DataFrame:
    """Decoded messages that have an address and an event time, with ``fault`` and a digest of the payload."""
    kept = ["topic_partition", "msg_offset", "broker_time", "payload", "digest"]
    decoded = decoded_rows(messages.withColumn("digest", payload_digest("payload")), "payload", kept)
    return decoded.where("ip is not null and unix_time is not null").withColumn("fault", guard.fault())


def trusted_actions(messages: DataFrame, guard: ClockGuard = ClockGuard()) -> DataFrame:
    """Messages without a fault, with the event time ``ts`` under the guard's watermark."""
    trusted = judged_messages(messages, guard).where("fault is null").drop("fault", "payload")
    return trusted.withColumn("ts", epoch_to_timestamp("unix_time")).withWatermark("ts", guard.watermark())


def guarded_alerts(messages: DataFrame, rules: CombinedRules = COMBINED_STREAM, guard: ClockGuard = ClockGuard()) -> DataFrame:
    """Flagged windows of a message stream, each once, when it can't change any more: ``ip, date, events, clicks, views``.

    Messages with equal payload bytes are one action.  They have one event time, so a digest is kept only
    until the watermark passes it.
    """
    actions = trusted_actions(messages, guard).dropDuplicates(["digest", "ts"])
    flagged = flag_profiles(window_counts(actions, rules.window, zero_views=rules.zero_views), rules)
    return flagged.select("ip", F.col("window_start").alias("date"), "events", "clicks", "views")


def run_guarded_detector(spark: SparkSession, path: str, folder: str, start: str | dict[str, dict[int, int]] = "earliest",
                         max_files_per_trigger: int | None = None, trigger: dict | None = None) -> list:
    """Start the detector over the messages landed at ``path``; returns its two running queries.

    ``folder`` keeps the tables ``alerts`` and ``quarantine`` (the messages set aside, marked ``ahead`` or
    ``late``), the checkpoints and the starting offsets.  Started again with the same folder it goes on
    where it stopped: file tables take every micro-batch once.
    """
    trigger = trigger or {"availableNow": True}

    def messages() -> DataFrame:
        return stream_from_offsets(spark, path, ACTION_TOPIC, start, f"{folder}/starting_offsets", max_files_per_trigger)

    aside = judged_messages(messages()).where("fault is not null").select(*(c.split()[0] for c in SET_ASIDE.split(", ")))
    return [start_table_stream(rows, f"{folder}/{name}", f"{folder}/checkpoints/{name}", f"{name} in {folder}", trigger)
            for name, rows in (("alerts", guarded_alerts(messages())), ("quarantine", aside))]


def note_horizon(spark: SparkSession, folder: str, query: StreamingQuery) -> None:
    """Store how far ``query``, a stopped one over trusted actions, has moved its watermark."""
    reached = [(p["eventTime"]["watermark"],) for p in query.recentProgress if "watermark" in p["eventTime"]]
    times = spark.createDataFrame(reached, "horizon string").select(F.to_timestamp("horizon").alias("horizon"))
    times.agg(F.max("horizon").alias("horizon")).write.mode("append").parquet(f"{folder}/horizons")


def read_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the largest event time of all trusted actions so far, less the guard's seconds."""
    return spark.read.schema("horizon timestamp").parquet(f"{folder}/horizons").agg(F.max("horizon").alias("horizon"))


def drain_guarded_detector(spark: SparkSession, path: str, folder: str, **options) -> DataFrame:
    """Run the detector until it has read all messages landed so far; returns every alert stored."""
    for query in run_guarded_detector(spark, path, folder, **options):
        query.awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{folder}/alerts")
