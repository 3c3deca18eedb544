"""Bursts that the combined detector misses, because the boundary between two fixed windows cuts them in two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.config import COMBINED_STREAM, CombinedRules
from botsieve.functions.ratio import click_view_ratio
from botsieve.functions.timecols import epoch_floor
from botsieve.operators.detectors import flag_profiles
from botsieve.operators.profiles import is_click, is_view, window_counts
from botsieve.plans.common import actions_table
from botsieve.plans.windows import PROFILES_CTE
from botsieve.sources.actions import counted_actions


def sliding_counts(actions: DataFrame, size: int = 300, slide: int = 10) -> DataFrame:
    """``ip, span, events, clicks, views, category_count, ratio`` of every span of ``size`` seconds, one each ``slide`` seconds.

    ``span`` is a span's first second; spans without actions are left out.  Actions are counted once for each
    pane of ``slide`` seconds and category.  A pane only says from which span on it counts and from which on no
    longer, and running sums over these changes give all counts: a smaller slide doesn't multiply the panes.
    A category that several panes of a span show is counted by the first of them, until the last one leaves.
    """
    if size % slide:
        raise ValueError("a span must be made of whole panes")
    counts = ["events", "clicks", "views", "category_count"]
    panes = counted_actions(actions).groupBy("ip", "category_id", epoch_floor("unix_time", slide).alias("pane")).agg(
        F.count("*").alias("events"), F.count_if(is_click()).alias("clicks"), F.count_if(is_view()).alias("views"))
    first, after = F.col("pane") - size + slide, F.col("pane") + slide
    seen_until = F.lag("pane").over(Window.partitionBy("ip", "category_id").orderBy("pane")) + slide
    panes = panes.withColumn("category_from", F.greatest(first, seen_until)).withColumn("category_count", F.col("category_id").isNotNull().cast("long"))

    def change(at: Column, **by: Column) -> Column:
        return F.struct(at.alias("span"), *(by.get(c, F.lit(0)).cast("long").alias(c) for c in counts))

    actions_in = {c: F.col(c) for c in counts[:3]}
    changes = panes.select("ip", F.inline(F.array(
        change(first, **actions_in), change(F.col("category_from"), category_count=F.col("category_count")), change(after, **{c: -F.col(c) for c in counts}))))
    by_time = Window.partitionBy("ip").orderBy("span")
    steps = changes.groupBy("ip", "span").agg(*(F.sum(c).alias(c) for c in counts)).select(
        "ip", "span", F.lead("span").over(by_time).alias("next"), *(F.sum(c).over(by_time).alias(c) for c in counts))
    steps = steps.where("events > 0").withColumn("ratio", click_view_ratio("clicks", "views", "one"))
    return steps.select("ip", F.explode(F.sequence("span", F.col("next") - slide, F.lit(slide).cast("long"))).alias("span"), *counts, "ratio")


def missed_bursts(actions: DataFrame, rules: CombinedRules = COMBINED_STREAM, slide: int = 10) -> DataFrame:
    """Flagged spans that overlap no flagged fixed window, joined where they overlap or touch.

    Returns ``ip, burst_start, burst_end, spans, peak_events``.
    """
    size = rules.window.size
    flagged = flag_profiles(window_counts(actions, rules.window), rules).select("ip", F.unix_seconds("window_start").alias("fixed"))
    spans = flag_profiles(sliding_counts(actions, size, slide), rules).select("ip", "span", "events")
    for last in (0, size - slide):  # a span overlaps the fixed windows of its first and its last pane
        spans = spans.withColumn("fixed", epoch_floor(F.col("span") + last, size)).join(flagged, ["ip", "fixed"], "left_anti")
    by_time = Window.partitionBy("ip").orderBy("span")
    parted = F.coalesce(F.col("span") - F.lag("span").over(by_time) > size, F.lit(False)).cast("int")
    bursts = spans.withColumn("parted", parted).withColumn("burst", F.sum("parted").over(by_time)).groupBy("ip", "burst")
    return bursts.agg(
        F.timestamp_seconds(F.min("span")).alias("burst_start"), F.timestamp_seconds(F.max("span") + size).alias("burst_end"),
        F.count("*").alias("spans"), F.max("events").alias("peak_events")).drop("burst")


def boundary_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of 300 s at any multiple of 10 s that no fixed 300 s window shows."""
    return missed_bursts(actions_table(spark, tables_dir))


BOUNDARY_BURSTS_SQL = PROFILES_CTE + """,
fixed AS (SELECT ip, ws FROM profiles WHERE events > 30 OR category_count > 10 OR ratio > 5),
s AS (
  SELECT ip, type, category_id, unix_time - ((unix_time % 10) + 10) % 10 - 10 * k AS span
  FROM a, range(30) AS r(k)),
flagged AS (
  SELECT ip, span, count(*) AS events FROM s GROUP BY ip, span
  HAVING count(*) > 30 OR count(DISTINCT category_id) > 10
      OR count(*) FILTER (WHERE type = 'click') / greatest(count(*) FILTER (WHERE type = 'view'), 1) > 5),
missed AS (
  SELECT * FROM flagged g WHERE NOT EXISTS (SELECT 1 FROM fixed f WHERE f.ip = g.ip AND f.ws < g.span + 300 AND f.ws + 300 > g.span)),
m AS (SELECT *, coalesce(span - lag(span) OVER (PARTITION BY ip ORDER BY span) > 300, false)::INT AS parted FROM missed),
b AS (SELECT *, sum(parted) OVER (PARTITION BY ip ORDER BY span) AS burst FROM m)
SELECT ip, to_timestamp(min(span)) AS burst_start, to_timestamp(max(span) + 300) AS burst_end, count(*) AS spans, max(events) AS peak_events
FROM b GROUP BY ip, burst
"""
