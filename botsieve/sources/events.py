"""Map the shared ``events`` table to actions.

``events(event_id, ts timestamp_ntz, user_id, event_type, value, props)``
becomes ``unix_time, ip, category_id, type``: the user id is spread over a
``172.10.a.b`` address, and the ``k`` of the props JSON picks one of 20
categories starting at 1000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.timecols import epoch_seconds_of_ntz

FIRST_CATEGORY = 1000
CATEGORY_COUNT = 20


def actions_from_events(events: DataFrame) -> DataFrame:
    """One action per events row: epoch seconds, a category from props ``k``, an address from the user id."""
    uid = F.col("user_id")
    k = F.get_json_object("props", "$.k").cast("int")
    return events.select(
        epoch_seconds_of_ntz("ts").alias("unix_time"),
        (F.lit(FIRST_CATEGORY) + k % CATEGORY_COUNT).cast("string").alias("category_id"),
        F.concat(
            F.lit("172.10."), F.expr("user_id div 255").cast("string"), F.lit("."), (uid % 255).cast("string")
        ).alias("ip"),
        F.col("event_type").alias("type"),
    )
