"""How many different addresses a category reached, from stored hourly summaries that add up to any span of hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.timecols import epoch_floor
from botsieve.plans.common import actions_table
from botsieve.session import run_dir
from botsieve.sources.actions import counted_actions

HOUR = 3600
SKETCH_BITS = 12  # a standard error of 1.6 percent


def hourly_summaries(actions: DataFrame) -> DataFrame:
    """``category_id, hour, events, addresses``: per category and UTC hour, its actions and a sketch of their addresses.

    ``hour`` is in epoch seconds.  Rows without address, time or category don't count.
    """
    known = counted_actions(actions).where("category_id is not null")
    return known.groupBy("category_id", epoch_floor("unix_time", HOUR).alias("hour")).agg(
        F.count("*").alias("events"), F.hll_sketch_agg("ip", SKETCH_BITS).alias("addresses"))


def _totals() -> list:
    return [F.sum("events").alias("events"), F.hll_sketch_estimate(F.hll_union_agg("addresses")).cast("double").alias("ips")]


def reach_between(summaries: DataFrame, start: int, end: int) -> DataFrame:
    """``category_id, events, ips`` over the hours that begin at or after ``start`` and before ``end``, in epoch seconds."""
    return summaries.where((F.col("hour") >= start) & (F.col("hour") < end)).groupBy("category_id").agg(*_totals())


def rolling_reach(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """``category_id, hour, events, ips`` over the ``hours`` that end with each hour in which the category has actions."""
    own = F.col("ends") == F.col("hour")
    spread = summaries.withColumn("ends", F.explode(F.sequence("hour", F.col("hour") + (hours - 1) * HOUR, F.lit(HOUR).cast("long"))))
    found = spread.groupBy("category_id", "ends").agg(*_totals(), F.max(own).alias("active")).where("active")
    return found.select("category_id", F.timestamp_seconds("ends").alias("hour"), "events", "ips")


def category_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses each category reached in the last 24 hours, hour by hour, answered from a table of summaries."""
    stored = f"{run_dir(spark, 'category_reach')}/summaries"
    hourly_summaries(actions_table(spark, tables_dir)).write.parquet(stored)
    return rolling_reach(spark.read.parquet(stored))
