"""Per-address window jobs over the typed action table (300 s windows unless noted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import WindowSpec
from botsieve.functions.ratio import register_click_view_ratio
from botsieve.operators import profiles as P
from botsieve.plans.common import actions_table

FIVE_MINUTES = WindowSpec(300)


def ip_window_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address's 300 s profile: counts, sorted distinct categories, their number and the click/view ratio."""
    return P.ip_profiles(actions_table(spark, tables_dir), FIVE_MINUTES)


def window_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions per address and 300 s window."""
    return P.window_event_counts(actions_table(spark, tables_dir), FIVE_MINUTES).drop("window_end")


def category_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per address, 300 s window and category; a NULL category is a row with 0 hits."""
    return P.category_hit_counts(actions_table(spark, tables_dir), FIVE_MINUTES).drop("window_end")


def busiest_category_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hit count of each address-window's most-hit category."""
    return P.busiest_category_hits(actions_table(spark, tables_dir), FIVE_MINUTES).drop("window_end")


def busiest_category_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address-window's most-hit category (ties to the smallest), its hits and how many categories tie."""
    return P.busiest_category_detail(actions_table(spark, tables_dir), FIVE_MINUTES)


def action_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate click and view counts per address and 300 s window, no zero rows."""
    return P.action_type_counts(actions_table(spark, tables_dir), FIVE_MINUTES).drop("window_end")


def click_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and views per address and 300 s window, zero where none."""
    return P.click_view_counts(actions_table(spark, tables_dir), FIVE_MINUTES).select(
        "ip", "window_start", "clicks", "views"
    )


def category_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct categories per address and 300 s window, and how many."""
    return P.category_sets(actions_table(spark, tables_dir), FIVE_MINUTES).drop("window_end")


def click_view_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click counts with their view counts per address-window; click-only windows kept with NULL views."""
    return P.click_view_join(actions_table(spark, tables_dir), FIVE_MINUTES).drop("window_end")


def sliding_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions per address over 300 s windows sliding every 100 s (three windows per action)."""
    return P.window_event_counts(actions_table(spark, tables_dir), WindowSpec(300, 100))


def filter_view_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions whose type is exactly view."""
    return P.type_filter(actions_table(spark, tables_dir), "view")


def click_view_ratio_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click-to-view ratio per profile through the registered SQL function."""
    name = register_click_view_ratio(spark)
    counts = click_view_counts(spark, tables_dir)
    return counts.select("ip", "window_start", F.expr(f"{name}(clicks, views)").alias("ratio"))


# Counted actions with their 300 s window start, in DuckDB.
COUNTED_ACTIONS_CTE = """
WITH a AS (
  SELECT *, unix_time - ((unix_time % 300) + 300) % 300 AS ws
  FROM ad_actions WHERE ip IS NOT NULL AND unix_time IS NOT NULL)"""

PROFILES_CTE = COUNTED_ACTIONS_CTE + """,
p AS (
  SELECT ip, ws, count(*) AS events,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(*) FILTER (WHERE type = 'view') AS views,
         coalesce(list_sort(list(DISTINCT category_id) FILTER (WHERE category_id IS NOT NULL)), []) AS categories
  FROM a GROUP BY ip, ws),
profiles AS (
  SELECT ip, ws, to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end,
         events, clicks, views, categories, len(categories) AS category_count,
         CASE WHEN views = 0 THEN clicks::DOUBLE ELSE clicks / views END AS ratio
  FROM p)"""

IP_WINDOW_PROFILES_SQL = PROFILES_CTE + """
SELECT ip, window_start, window_end, events, clicks, views, categories, category_count, ratio FROM profiles
"""

WINDOW_EVENT_COUNTS_SQL = COUNTED_ACTIONS_CTE + """
SELECT ip, to_timestamp(ws) AS window_start, count(*) AS events FROM a GROUP BY ip, ws
"""

CATEGORY_HIT_COUNTS_SQL = COUNTED_ACTIONS_CTE + """
SELECT ip, to_timestamp(ws) AS window_start, category_id, count(category_id) AS hits
FROM a GROUP BY ip, ws, category_id
"""

BUSIEST_CATEGORY_HITS_SQL = COUNTED_ACTIONS_CTE + """,
h AS (SELECT ip, ws, category_id, count(category_id) AS hits FROM a GROUP BY ip, ws, category_id)
SELECT ip, to_timestamp(ws) AS window_start, max(hits) AS max_hits FROM h GROUP BY ip, ws
"""

BUSIEST_CATEGORY_DETAIL_SQL = COUNTED_ACTIONS_CTE + """,
h AS (SELECT ip, ws, category_id, count(*) AS hits FROM a WHERE category_id IS NOT NULL GROUP BY ip, ws, category_id),
r AS (SELECT *, max(hits) OVER (PARTITION BY ip, ws) AS top,
             row_number() OVER (PARTITION BY ip, ws ORDER BY hits DESC, category_id) AS rn FROM h)
SELECT ip, to_timestamp(ws) AS window_start, category_id, hits,
       (SELECT count(*) FROM h h2 WHERE h2.ip = r.ip AND h2.ws = r.ws AND h2.hits = r.top) AS tied
FROM r WHERE rn = 1
"""

ACTION_TYPE_COUNTS_SQL = COUNTED_ACTIONS_CTE + """
SELECT ip, to_timestamp(ws) AS window_start, type, count(*) AS actions
FROM a WHERE type IN ('click', 'view') GROUP BY ip, ws, type
"""

CLICK_VIEW_COUNTS_SQL = COUNTED_ACTIONS_CTE + """
SELECT ip, to_timestamp(ws) AS window_start,
       count(*) FILTER (WHERE type = 'click') AS clicks, count(*) FILTER (WHERE type = 'view') AS views
FROM a GROUP BY ip, ws
"""

CATEGORY_SETS_SQL = PROFILES_CTE + """
SELECT ip, window_start, categories, category_count FROM profiles
"""

CLICK_VIEW_LEFT_JOIN_SQL = COUNTED_ACTIONS_CTE + """,
c AS (SELECT ip, ws, count(*) AS clicks FROM a WHERE type = 'click' GROUP BY ip, ws),
v AS (SELECT ip, ws, count(*) AS views FROM a WHERE type = 'view' GROUP BY ip, ws)
SELECT c.ip, to_timestamp(c.ws) AS window_start, c.clicks, v.views
FROM c LEFT JOIN v ON c.ip = v.ip AND c.ws = v.ws
"""

SLIDING_EVENT_COUNTS_SQL = """
WITH s AS (
  SELECT ip, unix_time - ((unix_time % 100) + 100) % 100 - k * 100 AS ws
  FROM ad_actions, range(0, 3) r(k) WHERE ip IS NOT NULL AND unix_time IS NOT NULL)
SELECT ip, to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, count(*) AS events
FROM s GROUP BY ip, ws
"""

FILTER_VIEW_ACTIONS_SQL = """
SELECT unix_time, category_id, ip, type FROM ad_actions WHERE type = 'view'
"""

CLICK_VIEW_RATIO_SQL_SQL = COUNTED_ACTIONS_CTE + """,
c AS (SELECT ip, ws, count(*) FILTER (WHERE type = 'click') AS clicks,
             count(*) FILTER (WHERE type = 'view') AS views FROM a GROUP BY ip, ws)
SELECT ip, to_timestamp(ws) AS window_start,
       CASE WHEN views = 0 THEN clicks::DOUBLE ELSE clicks / views END AS ratio
FROM c
"""
