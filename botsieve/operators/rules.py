"""The detection rules as Column predicates.  All comparisons are strict.

NULL-safe: a rule whose input is NULL evaluates to NULL, and an OR of rules
is then decided by the others (three-valued logic); :func:`fired` turns the
result into a plain boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.functions.ratio import click_view_ratio


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def volume(events: Column | str = "events", limit: float = 30) -> Column:
    """More than ``limit`` actions in the window."""
    return _c(events) > limit


def category_spread(category_count: Column | str = "category_count", limit: float = 10) -> Column:
    """More than ``limit`` distinct categories."""
    return _c(category_count) > limit


def category_repeat(max_hits: Column | str = "max_hits", limit: float = 6) -> Column:
    """One category hit more than ``limit`` times."""
    return _c(max_hits) > limit


def ratio_above(clicks: Column | str = "clicks", views: Column | str = "views", limit: float = 5,
                zero_views: str = "one") -> Column:
    """clicks / views above ``limit``; with ``zero_views="null"`` it cannot fire without views."""
    return click_view_ratio(clicks, views, zero_views) > limit


def ratio_below(clicks: Column | str = "clicks", views: Column | str = "views", limit: float = 30) -> Column:
    """At least one click and clicks / max(views, 1) below ``limit`` (the original reason 3)."""
    return (_c(clicks) > 0) & (click_view_ratio(clicks, views, "one") < limit)


def ratio_beyond(clicks: Column | str = "clicks", views: Column | str = "views", limit: float = 30) -> Column:
    """At least one click and clicks / max(views, 1) above ``limit`` (reason 3 pointing the other way)."""
    return (_c(clicks) > 0) & (click_view_ratio(clicks, views, "one") > limit)


def fired(rule: Column) -> Column:
    """A rule result as a boolean: NULL counts as not fired."""
    return F.coalesce(rule, F.lit(False))
