"""Typed actions: ``unix_time, category_id, ip, type`` (all nullable)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.timecols import epoch_day, epoch_to_timestamp


def with_event_time(actions: DataFrame) -> DataFrame:
    """Add ``ts`` (the instant of ``unix_time``) and ``dt`` (its UTC date)."""
    return actions.withColumn("ts", epoch_to_timestamp("unix_time")).withColumn("dt", epoch_day("unix_time"))


def counted_actions(actions: DataFrame) -> DataFrame:
    """Actions the detectors count: those with an address and an event time.

    Rows with a NULL ``ip`` would otherwise form one shared group that could
    be flagged; the strict decoder reports them instead.
    """
    counted = actions.where(F.col("ip").isNotNull() & F.col("unix_time").isNotNull())
    if "ts" not in counted.columns:
        counted = counted.withColumn("ts", epoch_to_timestamp("unix_time"))
    return counted


def as_typed_records(actions: DataFrame) -> DataFrame:
    """Actions in the typed-record shape: ``sType, ip, time, category_id, dt`` (UTC date)."""
    return actions.select(
        F.col("type").alias("sType"), "ip", F.col("unix_time").alias("time"), "category_id",
        epoch_day("unix_time").alias("dt"),
    )
