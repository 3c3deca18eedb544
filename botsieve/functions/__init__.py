"""Column-level building blocks: decoding, event time and the click/view ratio."""

from botsieve.functions.decode import (
    ACTION_SCHEMA,
    decode_text,
    reject_reason,
    strip_framing,
    is_framed,
)
from botsieve.functions.ratio import click_view_ratio, register_click_view_ratio
from botsieve.functions.timecols import (
    alert_time_text,
    epoch_day,
    epoch_floor,
    epoch_seconds_of_ntz,
    epoch_to_timestamp,
    micros_floor,
)

__all__ = [
    "ACTION_SCHEMA",
    "decode_text",
    "reject_reason",
    "strip_framing",
    "is_framed",
    "click_view_ratio",
    "register_click_view_ratio",
    "alert_time_text",
    "epoch_day",
    "epoch_floor",
    "epoch_seconds_of_ntz",
    "epoch_to_timestamp",
    "micros_floor",
]
