"""Jobs over the alert table's write log (``fraud_alerts``) and the alert sink."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators import alert_state as A
from botsieve.plans.common import table
from botsieve.plans.detection import batch_combined_alerts
from botsieve.session import run_dir
from botsieve.sinks.alerts import read_alert_folder, stamp_alerts, write_alert_batch
from botsieve.plans.detection import TOPIC_COUNTED_CTE as _TOPIC

# The moment the in-force queries are evaluated at.
AS_OF = dt.datetime(2026, 11, 3, 12, 0, 0, tzinfo=dt.timezone.utc)

STATE = "ip string, datets timestamp, reason string, written_at timestamp, ttl_seconds int, expires_at timestamp, writes long"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "fraud_alerts")


def active_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts in force at the reporting moment: last write wins, TTL from that write, 0 or NULL never expires."""
    return A.active_alerts(_log(spark, tables_dir), AS_OF)


def alert_table_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The write log merged into a stored table of one current row per alert, with its expiry and number of writes."""
    return merge_alert_writes(_log(spark, tables_dir), run_dir(spark, "alert_state"), batch_id=0)


def alert_writes_replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts written more than once, with exact repeats, first and last write and the TTLs used."""
    return A.replayed_alerts(_log(spark, tables_dir))


def alerts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily alert volume per reason (NULL for combined detectors): alerts, addresses and writes."""
    return A.alerts_per_day(_log(spark, tables_dir))


def repeat_offender_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses flagged in at least three windows, with their reasons and first and last flagged window."""
    return A.repeat_offenders(_log(spark, tables_dir), 3)


def alert_time_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert row with its window time as the zone-less text the alert writer sends to the store."""
    return A.alert_time_text(_log(spark, tables_dir))


def new_combined_alerts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined-detector alerts over the topic that were not yet in force, as inserted into the alert table with a 600 s TTL."""
    target = run_dir(spark, "new_alerts")
    inserted = insert_new_alerts(batch_combined_alerts(spark, tables_dir), _log(spark, tables_dir), target, AS_OF)
    return spark.read.schema(inserted.schema).parquet(target).select("ip", "datets")


def alert_sink_with_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the topic's combined-detector alerts as one batch with a 600 s TTL, then read them back."""
    target = f"{run_dir(spark, 'alert_sink')}/alerts"
    write_alert_batch(batch_combined_alerts(spark, tables_dir), target, batch_id=0, ttl_seconds=600)
    return read_alert_folder(spark, target).select("ip", "datets", "written_at", "expires_at", "ttl_seconds")


# DuckDB statements ----------------------------------------------------------

_STATE_CTES = """
w AS (
  SELECT *, CASE WHEN coalesce(ttl_seconds, 0) = 0 THEN NULL
                 ELSE written_at + to_seconds(ttl_seconds) END AS expires_at,
         coalesce(ttl_seconds, 0) = 0 AS never
  FROM fraud_alerts {where}),
r AS (
  SELECT *, count(*) OVER (PARTITION BY ip, datets, reason) AS writes,
         row_number() OVER (PARTITION BY ip, datets, reason
                            ORDER BY written_at DESC, never DESC, expires_at DESC NULLS LAST,
                                     ttl_seconds DESC NULLS LAST) AS rn
  FROM w)"""
_STATE = "\nWITH" + _STATE_CTES
_AS_OF = "TIMESTAMPTZ '2026-11-03 12:00:00+00'"

ACTIVE_ALERTS_SQL = _STATE.format(where="WHERE written_at <= TIMESTAMPTZ '2026-11-03 12:00:00+00'") + """
SELECT ip, datets, reason, written_at, expires_at FROM r
WHERE rn = 1 AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-11-03 12:00:00+00')
"""

ALERT_TABLE_CURRENT_STATE_SQL = _STATE.format(where="") + """
SELECT ip, datets, reason, written_at, ttl_seconds, expires_at, writes FROM r WHERE rn = 1
"""

ALERT_WRITES_REPLAYED_SQL = """
SELECT ip, datets, reason, count(*) AS writes,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fraud_alerts f2
                    WHERE f2.ip = f.ip AND f2.datets = f.datets AND f2.reason IS NOT DISTINCT FROM f.reason)) AS exact_repeats,
       min(written_at) AS first_written, max(written_at) AS last_written,
       coalesce(list_sort(list(DISTINCT ttl_seconds) FILTER (WHERE ttl_seconds IS NOT NULL)), []) AS ttls
FROM fraud_alerts f GROUP BY ip, datets, reason HAVING count(*) >= 2
"""

ALERTS_PER_DAY_SQL = """
SELECT CAST(datets AT TIME ZONE 'UTC' AS DATE) AS day, reason,
       count(DISTINCT (ip, datets)) AS alerts, count(DISTINCT ip) AS ips, count(*) AS writes
FROM fraud_alerts GROUP BY ALL
"""

REPEAT_OFFENDER_IPS_SQL = """
SELECT ip, count(DISTINCT datets) AS windows,
       coalesce(list_sort(list(DISTINCT reason) FILTER (WHERE reason IS NOT NULL)), []) AS reasons,
       min(datets) AS first_alert, max(datets) AS last_alert
FROM fraud_alerts GROUP BY ip HAVING count(DISTINCT datets) >= 3
"""

ALERT_TIME_TEXT_SQL = """
SELECT ip, datets, strftime(datets AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS datets_text FROM fraud_alerts
"""

NEW_COMBINED_ALERTS_MERGE_SQL = _TOPIC + "," + _STATE_CTES.format(where=f"WHERE written_at <= {_AS_OF}") + f""",
active AS (
  SELECT ip, datets FROM r
  WHERE rn = 1 AND reason IS NULL AND (expires_at IS NULL OR expires_at > {_AS_OF})),
cand AS (
  SELECT ip, to_timestamp(ws) AS date FROM ta GROUP BY ip, ws
  HAVING count(*) > 30 OR count(DISTINCT category_id) > 10
      OR count(*) FILTER (WHERE type = 'click') / greatest(count(*) FILTER (WHERE type = 'view'), 1) > 5)
SELECT ip, date AS datets FROM cand
WHERE NOT EXISTS (SELECT 1 FROM active WHERE active.ip = cand.ip AND active.datets = cand.date)
"""


def _version(spark: SparkSession, folder: str, batch_id: int | None = None) -> dict[int, int | None] | None:
    """Which batch wrote each bucket's current rows, as of ``batch_id`` or the last batch; None before any."""
    path = f"{folder}/versions" if batch_id is None else f"{folder}/versions/version={batch_id}"
    try:
        rows = spark.read.schema("bucket int, batch long" + (", version long" if batch_id is None else "")).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if batch_id is None:
        rows = rows.where(F.col("version") == rows.agg(F.max("version")).first()[0])
    return {r["bucket"]: r["batch"] for r in rows.collect()} or None


def _buckets(spark: SparkSession, folder: str, version: dict[int, int | None]) -> DataFrame:
    paths = [f"{folder}/batch={batch}/bucket={bucket}" for bucket, batch in version.items() if batch is not None]
    return spark.read.schema(STATE).parquet(*paths) if paths else spark.createDataFrame([], STATE)


def read_alert_state(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """The state that :func:`merge_alert_writes` keeps in ``folder``, after ``batch_id`` or the last batch."""
    return _buckets(spark, folder.rstrip("/"), _version(spark, folder.rstrip("/"), batch_id) or {})


def merge_alert_writes(writes: DataFrame, folder: str, batch_id: int, buckets: int = 64) -> DataFrame:
    """Bring the alert state stored in ``folder`` up to date with one batch of writes, and return it.

    Alerts lie in ``buckets`` by a hash of their key, and a batch rewrites only the buckets that it
    writes to.  A version, one small file saying which batch wrote each bucket, appears once all of
    them are stored, so readers never see half a batch.  Batches are numbered from 0 without gaps, as
    ``foreachBatch`` does; merging one again changes nothing.  ``buckets`` counts for a new folder
    only: choose it so that a bucket is a few hundred MB.
    """
    spark, folder = writes.sparkSession, folder.rstrip("/")
    if _version(spark, folder, batch_id):
        return read_alert_state(spark, folder, batch_id)
    version = _version(spark, folder, batch_id - 1) if batch_id else dict.fromkeys(range(buckets))
    if version is None:
        raise ValueError(f"batch {batch_id - 1} has not been merged into {folder}")
    bucket = F.pmod(F.xxhash64(*A.ALERT_KEY), F.lit(len(version))).cast("int")
    touched = [r[0] for r in writes.select(bucket).distinct().collect()]  # as many as there are buckets at most
    before = _buckets(spark, folder, {b: version[b] for b in touched})
    merged = A.merged_state(before, writes).withColumn("bucket", bucket)
    merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/batch={batch_id}")
    rows = list((version | dict.fromkeys(touched, batch_id)).items())
    spark.createDataFrame(rows, "bucket int, batch long").coalesce(1).write.mode("overwrite").parquet(f"{folder}/versions/version={batch_id}")
    return read_alert_state(spark, folder, batch_id)


def insert_new_alerts(candidates: DataFrame, log: DataFrame, target: str, as_of: dt.datetime,
                      ttl_seconds: int = 600, time_col: str = "date") -> DataFrame:
    """Append to the alert table the candidates not already in force at ``as_of``, written at ``as_of``.

    Rows already in the store are left as they are; running the same insert
    again finds the new rows in force and inserts nothing.  Returns the rows inserted.
    """
    fresh = A.new_alerts(candidates, log, as_of, time_col)
    stamped = stamp_alerts(fresh, written_at=as_of, ttl_seconds=ttl_seconds, time_col="datets")
    stamped.select("ip", "datets", F.lit(None).cast("string").alias("reason"), "written_at", "ttl_seconds").write.mode(
        "append"
    ).parquet(target)
    return stamped
