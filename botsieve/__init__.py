"""botsieve: bot and click-fraud detection on Spark.

Decode JSON click/view actions from a message topic or spooled log files,
profile each client address per event-time window, flag addresses by request
volume, category spread, category repetition and click-to-view ratio, and keep
the alerts in a table where they expire.  Every transform is a plain
DataFrame -> DataFrame function built from Spark SQL expressions, so the same
code runs on batch tables and on Structured Streaming.
"""

from botsieve.config import (
    COMBINED_STREAM,
    COMBINED_PER_BATCH,
    REASONS_PER_BATCH,
    WEEKLY_COMBINED,
    WEEKLY_REASONS,
    CombinedRules,
    ReasonRules,
    WindowSpec,
)

__all__ = [
    "COMBINED_STREAM",
    "COMBINED_PER_BATCH",
    "REASONS_PER_BATCH",
    "WEEKLY_COMBINED",
    "WEEKLY_REASONS",
    "CombinedRules",
    "ReasonRules",
    "WindowSpec",
]
