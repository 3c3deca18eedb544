"""Windows judged by the limits in force at their time, so that a changed limit leaves old verdicts as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.operators.profiles import window_counts

LIMITS = "measure string, above double, valid_from timestamp"
MOST_LIMITS = 100_000
MEASURES = {"events": "events", "categories": "category_count", "ratio": "ratio"}


def judge_by_dated_limits(actions: DataFrame, limits: DataFrame) -> DataFrame:
    """Every measure of an address's 300 s window that is above its limit: ``ip, date, measure, value, above, valid_from``.

    ``limits`` has the columns ``LIMITS``; measures are ``events``, ``categories`` and ``ratio`` (clicks per
    view).  A limit holds from ``valid_from`` until the next one of its measure; before the first a measure
    isn't judged.  Limits are looked up in every task, so there may be at most ``MOST_LIMITS``.
    """
    if limits.limit(MOST_LIMITS + 1).count() > MOST_LIMITS:
        raise ValueError(f"there may be at most {MOST_LIMITS} limits")
    until = F.lead("valid_from").over(Window.partitionBy("measure").orderBy("valid_from"))
    dated = F.broadcast(limits.select("measure", "above", "valid_from", until.alias("until")))
    values = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(c).cast("double").alias("value")) for name, c in MEASURES.items()))
    measured = window_counts(actions).select("ip", F.col("window_start").alias("date"), F.inline(values))
    in_force = (F.col("date") >= F.col("valid_from")) & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    judged = measured.join(dated, (measured["measure"] == dated["measure"]) & in_force & (F.col("value") > F.col("above")))
    return judged.select("ip", "date", measured["measure"], "value", "above", "valid_from")
