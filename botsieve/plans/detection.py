"""Rule and detector jobs over the typed action table and the topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import COMBINED_PER_BATCH, COMBINED_STREAM, PER_BATCH_TRIGGER_SECONDS, REASONS_PER_BATCH, WindowSpec
from botsieve.functions.timecols import micros_floor
from botsieve.operators import detectors as D
from botsieve.operators import profiles as P
from botsieve.operators import rules as R
from botsieve.plans.common import actions_table, topic_actions
from botsieve.plans.decoding import distinct_payload_actions
from botsieve.session import table_path
from botsieve.sources.topic import ACTION_TOPIC, REPLAY_TOPIC, read_messages
from botsieve.plans.decoding import DECODED_MESSAGES_CTE as _DECODED
from botsieve.plans.windows import COUNTED_ACTIONS_CTE as _COUNTED, PROFILES_CTE as _PROFILES

FIVE_MINUTES = WindowSpec(300)


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.window_counts(actions_table(spark, tables_dir), FIVE_MINUTES)


# Single rules -------------------------------------------------------------

def rule_volume_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-windows (300 s) with more than 30 actions: the volume rule alone."""
    return _profiles(spark, tables_dir).where(R.volume("events", 30)).select("ip", "window_start", "events")


def rule_category_spread_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-windows touching more than 10 distinct categories: the spread rule alone."""
    return (
        _profiles(spark, tables_dir)
        .where(R.category_spread("category_count", 10))
        .select("ip", "window_start", "category_count")
    )


def rule_category_repeat_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-windows where one category is hit more than 6 times: the repeat rule alone."""
    busiest = P.busiest_category_hits(actions_table(spark, tables_dir), FIVE_MINUTES)
    return busiest.where(R.category_repeat("max_hits", 6)).select("ip", "window_start", "max_hits")


def rule_ratio_above_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-windows with more than 5 clicks per view, no views read as one view."""
    counts = P.click_view_counts(actions_table(spark, tables_dir), FIVE_MINUTES)
    return counts.where(R.ratio_above("clicks", "views", 5, "one")).select("ip", "window_start", "clicks", "views")


def rule_ratio_above_null_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-windows with views and more than 5 clicks per view; without views the rule cannot fire."""
    counts = P.click_view_counts(actions_table(spark, tables_dir), FIVE_MINUTES)
    return counts.where(R.fired(R.ratio_above("clicks", "views", 5, "null"))).select(
        "ip", "window_start", "clicks", "views"
    )


def rule_ratio_below_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-windows that clicked and have fewer than 30 clicks per view.

    Missing views read as one view; views are shown as 0 when none.
    """
    joined = P.click_view_join(actions_table(spark, tables_dir), FIVE_MINUTES)
    views = F.coalesce("views", F.lit(0))
    return joined.where(R.ratio_below("clicks", views, 30)).select("ip", "window_start", "clicks", views.alias("views"))


# Detectors over the typed table ------------------------------------------

def combined_alerts_null_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined detector with unknown-ratio policy over 100 s windows, one batch."""
    flagged = D.detect_combined(actions_table(spark, tables_dir), COMBINED_PER_BATCH)
    return flagged.select("ip", F.col("window_start").alias("datets"))


def reason_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reason-coded detector over the whole typed table: one row per rule an address-window breaks."""
    fired = D.detect_reasons(actions_table(spark, tables_dir), REASONS_PER_BATCH)
    return fired.select("ip", "reason", F.col("window_end").alias("date"))


def reason_alerts_ratio_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reason-coded detector with its ratio rule flagging heavy clickers (above 30 clicks per view)."""
    rules = REASONS_PER_BATCH.with_(ratio_direction="above")
    fired = D.detect_reasons(actions_table(spark, tables_dir), rules)
    return fired.select("ip", "reason", F.col("window_end").alias("date"))


def alert_rule_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each combined-detector alert with the profile behind it and the names of the rules that fired."""
    return D.explain_alerts(_profiles(spark, tables_dir), COMBINED_STREAM)


def combined_policy_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-windows the two zero-view policies judge differently, with the policy that flags them."""
    return D.policy_disagreements(_profiles(spark, tables_dir), COMBINED_STREAM)


# Detectors over the topic -------------------------------------------------

def batch_combined_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stateful detector's rules run once over all messages: every window is judged."""
    flagged = D.detect_combined(topic_actions(spark, tables_dir), COMBINED_STREAM)
    return flagged.select("ip", F.col("window_start").alias("date"))


def deduplicated_combined_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined detector after producer resends are removed."""
    messages = read_messages(spark, table_path(tables_dir, "ad_messages"), [ACTION_TOPIC, REPLAY_TOPIC])
    flagged = D.detect_combined(distinct_payload_actions(messages), COMBINED_STREAM)
    return flagged.select("ip", F.col("window_start").alias("date"))


def with_arrival_batch(messages: DataFrame, seconds: int = PER_BATCH_TRIGGER_SECONDS) -> DataFrame:
    """Tag each message with the start of its epoch-aligned arrival interval (``batch_start``).

    Replays the micro-batches of a stateless job on a ``seconds`` trigger:
    grouping by ``batch_start`` keeps every batch's state apart.
    """
    return messages.withColumn("batch_start", micros_floor("broker_time", seconds))


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    keep = ["topic", "topic_partition", "msg_offset", "broker_time"]
    return with_arrival_batch(topic_actions(spark, tables_dir, ACTION_TOPIC, keep))


def per_batch_combined_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stateless combined detector per 10 s arrival batch over 100 s windows, as the per-batch job writes it."""
    flagged = D.detect_combined(_arrivals(spark, tables_dir), COMBINED_PER_BATCH, keys=["batch_start"])
    return flagged.select("batch_start", "ip", F.col("window_start").alias("datets"))


def per_batch_combined_alerts_date_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-batch combined detector grouping each batch by UTC day, as the original day-truncated job did."""
    rules = COMBINED_PER_BATCH.with_(window=WindowSpec(100, mode="date"))
    flagged = D.detect_combined(_arrivals(spark, tables_dir), rules, keys=["batch_start"])
    return flagged.select("batch_start", "ip", F.col("window_start").alias("datets"))


def per_batch_reason_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reason-coded detector per 10 s arrival batch over 300 s windows: one row per rule hit."""
    fired = D.detect_reasons(_arrivals(spark, tables_dir), REASONS_PER_BATCH, keys=["batch_start"])
    return fired.select("batch_start", "ip", "reason", F.col("window_end").alias("date"))


def per_batch_reason_alerts_date_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-batch reason-coded detector grouping each batch by UTC day, window end at midnight + 300 s."""
    rules = REASONS_PER_BATCH.with_(window=WindowSpec(300, mode="date"))
    fired = D.detect_reasons(_arrivals(spark, tables_dir), rules, keys=["batch_start"])
    return fired.select("batch_start", "ip", "reason", F.col("window_end").alias("date"))


def stream_per_batch_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions, clicks and views per 10 s arrival batch, address and 100 s window, as the stateless jobs see them."""
    counts = P.click_view_counts(_arrivals(spark, tables_dir), WindowSpec(100), keys=["batch_start"])
    return counts.select("batch_start", "ip", "window_start", "events", "clicks", "views")


# DuckDB statements ----------------------------------------------------------


RULE_VOLUME_HITS_SQL = _PROFILES + """
SELECT ip, window_start, events FROM profiles WHERE events > 30
"""

RULE_CATEGORY_SPREAD_HITS_SQL = _PROFILES + """
SELECT ip, window_start, category_count FROM profiles WHERE category_count > 10
"""

RULE_CATEGORY_REPEAT_HITS_SQL = _COUNTED + """,
h AS (SELECT ip, ws, category_id, count(category_id) AS hits FROM a GROUP BY ip, ws, category_id)
SELECT ip, to_timestamp(ws) AS window_start, max(hits) AS max_hits FROM h GROUP BY ip, ws HAVING max(hits) > 6
"""

RULE_RATIO_ABOVE_HITS_SQL = _PROFILES + """
SELECT ip, window_start, clicks, views FROM profiles WHERE clicks / greatest(views, 1) > 5
"""

RULE_RATIO_ABOVE_NULL_HITS_SQL = _PROFILES + """
SELECT ip, window_start, clicks, views FROM profiles WHERE views > 0 AND clicks / views > 5
"""

RULE_RATIO_BELOW_HITS_SQL = _PROFILES + """
SELECT ip, window_start, clicks, views FROM profiles WHERE clicks > 0 AND clicks / greatest(views, 1) < 30
"""

COMBINED_ALERTS_NULL_RATIO_SQL = """
WITH a AS (
  SELECT *, unix_time - ((unix_time % 100) + 100) % 100 AS ws
  FROM ad_actions WHERE ip IS NOT NULL AND unix_time IS NOT NULL),
p AS (
  SELECT ip, ws, count(*) AS events, count(DISTINCT category_id) AS cats,
         count(*) FILTER (WHERE type = 'click') AS clicks, count(*) FILTER (WHERE type = 'view') AS views
  FROM a GROUP BY ip, ws)
SELECT ip, to_timestamp(ws) AS datets FROM p
WHERE events > 30 OR cats > 10 OR (views > 0 AND clicks / views > 5)
"""

_REASON_PROFILES = _COUNTED + """,
h AS (
  SELECT ip, ws, category_id, count(*) AS n, count(category_id) AS hits,
         count(*) FILTER (WHERE type = 'click') AS c, count(*) FILTER (WHERE type = 'view') AS v
  FROM a GROUP BY ip, ws, category_id),
rp AS (SELECT ip, ws, sum(n) AS events, sum(c) AS clicks, sum(v) AS views, max(hits) AS max_hits FROM h GROUP BY ip, ws)"""

REASON_ALERTS_SQL = _REASON_PROFILES + """
SELECT ip, '1' AS reason, to_timestamp(ws + 300) AS date FROM rp WHERE events > 35
UNION ALL SELECT ip, '2', to_timestamp(ws + 300) FROM rp WHERE max_hits > 6
UNION ALL SELECT ip, '3', to_timestamp(ws + 300) FROM rp WHERE clicks > 0 AND clicks / greatest(views, 1) < 30
"""

REASON_ALERTS_RATIO_ABOVE_SQL = _REASON_PROFILES + """
SELECT ip, '1' AS reason, to_timestamp(ws + 300) AS date FROM rp WHERE events > 35
UNION ALL SELECT ip, '2', to_timestamp(ws + 300) FROM rp WHERE max_hits > 6
UNION ALL SELECT ip, '3', to_timestamp(ws + 300) FROM rp WHERE clicks > 0 AND clicks / greatest(views, 1) > 30
"""

ALERT_RULE_EXPLANATIONS_SQL = _PROFILES + """,
r AS (
  SELECT *, list_filter([CASE WHEN events > 30 THEN 'volume' END,
                         CASE WHEN category_count > 10 THEN 'spread' END,
                         CASE WHEN ratio > 5 THEN 'ratio' END], lambda x: x IS NOT NULL) AS rules
  FROM profiles)
SELECT ip, window_start, events, category_count, clicks, views, ratio, rules FROM r WHERE len(rules) > 0
"""

COMBINED_POLICY_DISAGREEMENTS_SQL = _PROFILES + """,
f AS (
  SELECT *, (events > 30 OR category_count > 10 OR clicks / greatest(views, 1) > 5) AS a,
            (events > 30 OR category_count > 10 OR coalesce(views > 0 AND clicks / views > 5, false)) AS b
  FROM profiles)
SELECT ip, window_start, clicks, views, CASE WHEN a THEN 'one' ELSE 'null' END AS flagged_by FROM f WHERE a <> b
"""

# Counted topic actions with their 300 s window start.
TOPIC_COUNTED_CTE = _DECODED + """,
ta AS (
  SELECT *, unix_time - ((unix_time % 300) + 300) % 300 AS ws
  FROM decoded WHERE topic = 'adlog.actions' AND ip IS NOT NULL AND unix_time IS NOT NULL)"""

BATCH_COMBINED_ALERTS_SQL = TOPIC_COUNTED_CTE + """
SELECT ip, to_timestamp(ws) AS date FROM ta GROUP BY ip, ws
HAVING count(*) > 30 OR count(DISTINCT category_id) > 10
    OR count(*) FILTER (WHERE type = 'click') / greatest(count(*) FILTER (WHERE type = 'view'), 1) > 5
"""

DEDUPLICATED_COMBINED_ALERTS_SQL = _DECODED + """,
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY payload ORDER BY broker_time, topic, topic_partition, msg_offset) AS rn
  FROM decoded WHERE topic IN ('adlog.actions', 'adlog.actions.replay')),
da AS (
  SELECT *, unix_time - ((unix_time % 300) + 300) % 300 AS ws
  FROM firsts WHERE rn = 1 AND ip IS NOT NULL AND unix_time IS NOT NULL)
SELECT ip, to_timestamp(ws) AS date FROM da GROUP BY ip, ws
HAVING count(*) > 30 OR count(DISTINCT category_id) > 10
    OR count(*) FILTER (WHERE type = 'click') / greatest(count(*) FILTER (WHERE type = 'view'), 1) > 5
"""

# Counted topic actions with their 10 s arrival batch.
_ARRIVALS = _DECODED + """,
arr AS (
  SELECT *, make_timestamp(epoch_us(broker_time) - ((epoch_us(broker_time) % 10000000) + 10000000) % 10000000) AS batch_start
  FROM decoded WHERE topic = 'adlog.actions' AND ip IS NOT NULL AND unix_time IS NOT NULL)"""

PER_BATCH_COMBINED_ALERTS_SQL = _ARRIVALS + """
SELECT batch_start, ip, to_timestamp(unix_time - ((unix_time % 100) + 100) % 100) AS datets
FROM arr GROUP BY batch_start, ip, unix_time - ((unix_time % 100) + 100) % 100
HAVING count(*) > 30 OR count(DISTINCT category_id) > 10
    OR (count(*) FILTER (WHERE type = 'view') > 0
        AND count(*) FILTER (WHERE type = 'click') / count(*) FILTER (WHERE type = 'view') > 5)
"""

PER_BATCH_COMBINED_ALERTS_DATE_MODE_SQL = _ARRIVALS + """
SELECT batch_start, ip, to_timestamp(unix_time - ((unix_time % 86400) + 86400) % 86400) AS datets
FROM arr GROUP BY batch_start, ip, unix_time - ((unix_time % 86400) + 86400) % 86400
HAVING count(*) > 30 OR count(DISTINCT category_id) > 10
    OR (count(*) FILTER (WHERE type = 'view') > 0
        AND count(*) FILTER (WHERE type = 'click') / count(*) FILTER (WHERE type = 'view') > 5)
"""


def _per_batch_reasons(unit: int, end_offset: int) -> str:
    ws = f"unix_time - ((unix_time % {unit}) + {unit}) % {unit}"
    return _ARRIVALS + f""",
h AS (
  SELECT batch_start, ip, {ws} AS ws, category_id, count(*) AS n, count(category_id) AS hits,
         count(*) FILTER (WHERE type = 'click') AS c, count(*) FILTER (WHERE type = 'view') AS v
  FROM arr GROUP BY ALL),
rp AS (SELECT batch_start, ip, ws, sum(n) AS events, sum(c) AS clicks, sum(v) AS views, max(hits) AS max_hits
       FROM h GROUP BY batch_start, ip, ws)
SELECT batch_start, ip, '1' AS reason, to_timestamp(ws + {end_offset}) AS date FROM rp WHERE events > 35
UNION ALL SELECT batch_start, ip, '2', to_timestamp(ws + {end_offset}) FROM rp WHERE max_hits > 6
UNION ALL SELECT batch_start, ip, '3', to_timestamp(ws + {end_offset}) FROM rp
  WHERE clicks > 0 AND clicks / greatest(views, 1) < 30
"""


PER_BATCH_REASON_ALERTS_SQL = _per_batch_reasons(300, 300)
PER_BATCH_REASON_ALERTS_DATE_MODE_SQL = _per_batch_reasons(86400, 300)

STREAM_PER_BATCH_EVENT_COUNTS_SQL = _ARRIVALS + """
SELECT batch_start, ip, to_timestamp(unix_time - ((unix_time % 100) + 100) % 100) AS window_start,
       count(*) AS events, count(*) FILTER (WHERE type = 'click') AS clicks,
       count(*) FILTER (WHERE type = 'view') AS views
FROM arr GROUP BY batch_start, ip, unix_time - ((unix_time % 100) + 100) % 100
"""
