"""Every click credited to the ad view before it, live: clicks without a view stand out as likely fraud.

Clicks and views meet in windows that overlap by the reach, so a click after the overlap finds all its views
there and only views inside an overlap are held twice.  A window is kept in state until the watermark closes it.
An address's traffic is thereby dealt out by category and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators.profiles import is_click, is_view
from botsieve.sources.topic import ACTION_TOPIC, stream_from_offsets
from botsieve.streaming.guarded import ClockGuard, note_horizon, read_horizon, trusted_actions
from botsieve.streaming.stateful import start_table_stream

REACH_SECONDS = 300
SLIDE_SECONDS = 900  # longer: fewer views are held twice, but all are held for longer
FINAL_SECONDS = 7200
ATTRIBUTED = "topic_partition int, msg_offset long, unix_time long, ip string, category_id string, view_time long"


def attribute_clicks(messages: DataFrame, reach: int = REACH_SECONDS) -> DataFrame:
    """Each click of a message stream once, with ``view_time``: the latest view by its address in its category, NULL if none.

    A view counts when it came at most ``reach`` seconds before the click, or in the same second, even if
    its message arrived later.  Clicks without a category match nothing.
    """
    paired = trusted_actions(messages).withColumn("window", F.window("ts", f"{SLIDE_SECONDS + reach} seconds", f"{SLIDE_SECONDS} seconds"))
    after_overlap = F.unix_seconds("ts") >= F.unix_seconds("window.start") + reach
    matching = paired.where((is_click() & after_overlap) | (is_view() & F.col("category_id").isNotNull()))
    grouped = matching.groupBy("ip", "category_id", "window").agg(
        F.collect_list(F.when(is_click(), F.struct("topic_partition", "msg_offset", "unix_time"))).alias("clicks"),
        F.collect_set(F.when(is_view(), F.col("unix_time"))).alias("views"))
    clicks = grouped.select("ip", "category_id", "views", F.explode("clicks").alias("click"))
    before = F.filter("views", lambda view: (view <= F.col("click.unix_time")) & (view >= F.col("click.unix_time") - reach))
    return clicks.select("click.*", "ip", "category_id", F.array_max(before).alias("view_time"))


def drain_attribution(spark: SparkSession, path: str, folder: str, start: str | dict[str, dict[int, int]] = "earliest",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Credit the clicks of all messages landed so far; returns those more than ``FINAL_SECONDS`` before the latest action.

    Run again with the same ``folder`` it goes on where it stopped; every click is stored once.
    """
    messages = stream_from_offsets(spark, path, ACTION_TOPIC, start, f"{folder}/starting_offsets", max_files_per_trigger)
    query = start_table_stream(attribute_clicks(messages), f"{folder}/clicks", f"{folder}/checkpoints/clicks", f"clicks in {folder}", {"availableNow": True})
    query.awaitTermination()
    note_horizon(spark, folder, query)
    guard = ClockGuard()
    latest = F.unix_seconds("horizon") + guard.ahead + guard.late
    stored = spark.read.schema(ATTRIBUTED).parquet(f"{folder}/clicks").crossJoin(F.broadcast(read_horizon(spark, folder)))  # a single row
    return stored.where(F.col("unix_time") + FINAL_SECONDS < latest).drop("horizon")
