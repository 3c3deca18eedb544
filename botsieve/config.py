"""Window, threshold and policy settings, with the stock detector presets.

All comparisons made with these thresholds are strict (``>`` or ``<``).
"""

from __future__ import annotations

import configparser
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class WindowSpec:
    """An epoch-aligned event-time window of ``size`` seconds sliding by ``slide``.

    ``slide == size`` is a tumbling window.  ``mode="date"`` reproduces the
    day-truncated event time of the original per-batch jobs: every action
    falls in the window that starts at the UTC midnight of its date.
    """

    size: int = 300
    slide: int | None = None
    mode: str = "time"

    def __post_init__(self):
        slide = self.size if self.slide is None else self.slide
        if self.size <= 0 or slide <= 0 or slide > self.size:
            raise ValueError(f"window needs 0 < slide <= size, got size={self.size} slide={slide}")
        if self.mode not in ("time", "date"):
            raise ValueError(f"window mode must be 'time' or 'date', got {self.mode!r}")
        object.__setattr__(self, "slide", slide)

    @property
    def tumbling(self) -> bool:
        return self.slide == self.size

    def duration(self) -> str:
        return f"{self.size} seconds"

    def slide_duration(self) -> str:
        return f"{self.slide} seconds"


@dataclass(frozen=True)
class CombinedRules:
    """Combined detector: flag when any of volume, spread or ratio fires.

    ``zero_views="one"`` divides clicks by 1 when there are no views (the
    stateful detector); ``zero_views="null"`` makes the ratio unknown, so the
    ratio rule cannot fire (the per-batch detector).
    """

    window: WindowSpec = field(default_factory=WindowSpec)
    max_events: int = 30
    max_categories: int = 10
    max_ratio: float = 5.0
    zero_views: str = "one"
    watermark_seconds: int | None = 1

    def __post_init__(self):
        if self.zero_views not in ("one", "null"):
            raise ValueError(f"zero_views must be 'one' or 'null', got {self.zero_views!r}")

    def with_(self, **changes) -> "CombinedRules":
        return replace(self, **changes)


@dataclass(frozen=True)
class ReasonRules:
    """Reason-coded detector: one alert row per rule that fires.

    Reason "1": events > ``max_events``; "2": one category hit more than
    ``max_category_hits`` times; "3": at least one click and
    clicks / max(views, 1) below ``ratio_limit`` (``ratio_direction="below"``,
    as originally shipped) or above it (``"above"``).
    """

    window: WindowSpec = field(default_factory=WindowSpec)
    max_events: int = 35
    max_category_hits: int = 6
    ratio_limit: float = 30.0
    ratio_direction: str = "below"
    watermark_seconds: int | None = None

    def __post_init__(self):
        if self.ratio_direction not in ("below", "above"):
            raise ValueError(f"ratio_direction must be 'below' or 'above', got {self.ratio_direction!r}")

    def with_(self, **changes) -> "ReasonRules":
        return replace(self, **changes)


# Presets with the original thresholds.
COMBINED_STREAM = CombinedRules(WindowSpec(300), 30, 10, 5.0, "one", 1)
COMBINED_PER_BATCH = CombinedRules(WindowSpec(100), 30, 10, 5.0, "null", None)
REASONS_PER_BATCH = ReasonRules(WindowSpec(300), 35, 6, 30.0, "below", None)

# Lowered thresholds over 7-day windows, tuned for sparse traffic such as the
# shared events table, where a 300 s window never holds more than a few actions.
WEEK_SECONDS = 604_800
WEEKLY_COMBINED = CombinedRules(WindowSpec(WEEK_SECONDS), 20, 13, 3.0, "one", 1)
WEEKLY_REASONS = ReasonRules(WindowSpec(WEEK_SECONDS), 22, 3, 0.5, "below", None)

# Time-to-live of alert rows written by the streaming detector.
DEFAULT_ALERT_TTL_SECONDS = 600
# Trigger interval of the stateless per-batch jobs.
PER_BATCH_TRIGGER_SECONDS = 10


@dataclass(frozen=True)
class StreamSettings:
    """Launch settings of the long-running topic detector."""

    topic: str = "adlog.actions"
    servers: str = "localhost:9092"
    checkpoint_dir: str = ""
    ttl_seconds: int = DEFAULT_ALERT_TTL_SECONDS
    alert_table: str = ""
    starting_offsets: str = "latest"

    @classmethod
    def from_file(cls, path: str) -> "StreamSettings":
        """Read a settings file as :meth:`from_text` does."""
        with open(path, encoding="utf-8") as fh:
            return cls.from_text(fh.read())

    @classmethod
    def from_text(cls, text: str) -> "StreamSettings":
        """Read ``key=value`` settings (topic, servers, checkpointDir, ttl, tableName)."""
        parser = configparser.ConfigParser()
        parser.read_string("[settings]\n" + text)
        s = parser["settings"]
        return cls(
            topic=s.get("topic", cls.topic),
            servers=s.get("servers", s.get("sparkserver", cls.servers)),
            checkpoint_dir=s.get("checkpointdir", ""),
            ttl_seconds=int(s.get("ttl", str(DEFAULT_ALERT_TTL_SECONDS))),
            alert_table=s.get("tablename", ""),
            starting_offsets=s.get("startingoffsets", "latest"),
        )
