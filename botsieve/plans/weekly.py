"""Detectors on the shared ``events`` table with the weekly profile.

Events map to actions (see :mod:`botsieve.sources.events`); windows are 7
days, epoch aligned, and thresholds are lowered for sparse traffic.  Window
bounds are reported in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import WEEK_SECONDS, WEEKLY_COMBINED, WEEKLY_REASONS, WindowSpec
from botsieve.operators.detectors import detect_combined, detect_reasons
from botsieve.operators.profiles import window_event_counts
from botsieve.plans.common import table
from botsieve.sources.events import actions_from_events

DAY_SECONDS = 86_400


def weekly_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared events table mapped to actions."""
    return actions_from_events(table(spark, tables_dir, "events"))


def weekly_combined_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined detector over 7-day windows: ip, window_start (epoch seconds)."""
    flagged = detect_combined(weekly_actions(spark, tables_dir), WEEKLY_COMBINED)
    return flagged.select("ip", F.unix_seconds("window_start").alias("window_start"))


def weekly_reason_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason-coded detector over 7-day windows: ip, reason, window_end (epoch seconds)."""
    fired = detect_reasons(weekly_actions(spark, tables_dir), WEEKLY_REASONS)
    return fired.select("ip", "reason", F.unix_seconds("window_end").alias("window_end"))


def weekly_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions per address over 7-day windows sliding by one day."""
    counts = window_event_counts(weekly_actions(spark, tables_dir), WindowSpec(WEEK_SECONDS, DAY_SECONDS))
    return counts.select(
        "ip",
        F.unix_seconds("window_start").alias("window_start"),
        F.unix_seconds("window_end").alias("window_end"),
        "events",
    )


_WEEKLY_ACTIONS = """
WITH actions AS (
  SELECT epoch_us(ts) // 1000000 AS unix_time,
         '172.10.' || (user_id // 255) || '.' || (user_id % 255) AS ip,
         CAST(1000 + CAST(json_extract_string(props, '$.k') AS INT) % 20 AS VARCHAR) AS category_id,
         event_type AS type
  FROM events)"""

WEEKLY_COMBINED_ALERTS_SQL = _WEEKLY_ACTIONS + """,
profiles AS (
  SELECT ip, unix_time - unix_time % 604800 AS window_start,
         count(*) AS events, count(DISTINCT category_id) AS categories,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(*) FILTER (WHERE type = 'view') AS views
  FROM actions WHERE ip IS NOT NULL AND unix_time IS NOT NULL GROUP BY ALL)
SELECT ip, window_start FROM profiles
WHERE events > 20 OR categories > 13 OR clicks / greatest(views, 1) > 3
"""

WEEKLY_REASON_ALERTS_SQL = _WEEKLY_ACTIONS + """,
per_cat AS (
  SELECT ip, unix_time - unix_time % 604800 AS ws, category_id,
         count(*) AS n, count(category_id) AS hits,
         count(*) FILTER (WHERE type = 'click') AS c, count(*) FILTER (WHERE type = 'view') AS v
  FROM actions WHERE ip IS NOT NULL AND unix_time IS NOT NULL GROUP BY ALL),
prof AS (
  SELECT ip, ws, sum(n) AS events, sum(c) AS clicks, sum(v) AS views, max(hits) AS max_hits
  FROM per_cat GROUP BY ip, ws)
SELECT ip, '1' AS reason, ws + 604800 AS window_end FROM prof WHERE events > 22
UNION ALL
SELECT ip, '2', ws + 604800 FROM prof WHERE max_hits > 3
UNION ALL
SELECT ip, '3', ws + 604800 FROM prof WHERE clicks > 0 AND clicks / greatest(views, 1) < 0.5
"""

WEEKLY_SLIDING_COUNTS_SQL = _WEEKLY_ACTIONS + """,
starts AS (
  SELECT ip, unix_time - unix_time % 86400 - k * 86400 AS window_start
  FROM actions, range(0, 7) r(k)
  WHERE ip IS NOT NULL AND unix_time IS NOT NULL)
SELECT ip, window_start, window_start + 604800 AS window_end, count(*) AS events
FROM starts GROUP BY ip, window_start
"""
