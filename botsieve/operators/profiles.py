"""Per-address window profiles and the counts the rules are built from.

Every function takes typed actions (``unix_time, category_id, ip, type`` and
optionally ``ts``) and groups them by (``keys``, ip, window).  Grouping is a
hash aggregate with map-side partial aggregation, so an address holding a large
share of all actions is pre-combined in every task before the shuffle.
``keys`` adds leading grouping columns, such as the arrival batch of the
stateless per-batch jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.config import WindowSpec
from botsieve.functions.ratio import click_view_ratio
from botsieve.functions.timecols import SECONDS_PER_DAY, epoch_floor, epoch_to_timestamp
from botsieve.sources.actions import counted_actions

DEFAULT_WINDOW = WindowSpec(300)


def event_time(actions: DataFrame, window: WindowSpec) -> Column:
    """The time the window is taken over: the event instant, or its UTC midnight in date mode."""
    if window.mode == "date":
        return epoch_to_timestamp(epoch_floor("unix_time", SECONDS_PER_DAY))
    return F.col("ts") if "ts" in actions.columns else epoch_to_timestamp("unix_time")


def window_column(actions: DataFrame, window: WindowSpec) -> Column:
    """Epoch-aligned ``[start, end)`` window struct; sliding windows expand each row."""
    t = event_time(actions, window)
    if window.tumbling:
        return F.window(t, window.duration())
    return F.window(t, window.duration(), window.slide_duration())


def _windowed(actions: DataFrame, window: WindowSpec) -> DataFrame:
    return counted_actions(actions).withColumn("window", window_column(actions, window))


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def is_click() -> Column:
    """The action's type is exactly ``click``."""
    return F.col("type") == "click"


def is_view() -> Column:
    """The action's type is exactly ``view``."""
    return F.col("type") == "view"


def profile_aggregates() -> list[Column]:
    """events, clicks, views and the distinct non-NULL categories, in one pass."""
    return [
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_click()).alias("clicks"),
        F.count_if(is_view()).alias("views"),
        F.collect_set("category_id").alias("category_set"),
    ]


def finish_profiles(grouped: DataFrame, keys: Sequence[str], zero_views: str = "one") -> DataFrame:
    """Turn aggregated (keys, ip, window) rows into the profile columns."""
    return grouped.select(
        *keys,
        "ip",
        *_bounds(),
        "events",
        "clicks",
        "views",
        F.sort_array("category_set").alias("categories"),
        F.size("category_set").alias("category_count"),
        click_view_ratio("clicks", "views", zero_views).alias("ratio"),
    )


def ip_profiles(
    actions: DataFrame,
    window: WindowSpec = DEFAULT_WINDOW,
    keys: Sequence[str] = (),
    zero_views: str = "one",
) -> DataFrame:
    """One row per (keys, ip, window) with a counted action.

    Columns: keys, ip, window_start, window_end, events, clicks, views,
    categories (sorted distinct non-NULL), category_count, ratio.

    On a batch frame the actions are first counted per category with a
    fixed-width hash aggregation, so only distinct (address, window, category)
    rows reach the list-collecting aggregation.  On a stream a single stateful
    aggregation keeps each window's counts and category set.
    """
    windowed = _windowed(actions, window)
    if actions.isStreaming:
        grouped = windowed.groupBy(*keys, "ip", "window").agg(*profile_aggregates())
        return finish_profiles(grouped, keys, zero_views)
    per_category = windowed.groupBy(*keys, "ip", "window", "category_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_click()).alias("clicks"),
        F.count_if(is_view()).alias("views"),
    )
    grouped = per_category.groupBy(*keys, "ip", "window").agg(
        F.sum("events").alias("events"),
        F.sum("clicks").alias("clicks"),
        F.sum("views").alias("views"),
        F.collect_list("category_id").alias("category_set"),
    )
    return finish_profiles(grouped, keys, zero_views)


def window_counts(
    actions: DataFrame,
    window: WindowSpec = DEFAULT_WINDOW,
    keys: Sequence[str] = (),
    zero_views: str = "one",
) -> DataFrame:
    """Everything the rules read, per (keys, ip, window), from two hash aggregations.

    Columns: keys, ip, window_start, window_end, events, clicks, views,
    category_count (distinct non-NULL categories), max_hits (hits of the
    busiest non-NULL category, 0 if none), first and last (event seconds), ratio.

    Actions are first counted per category, then per window: distinct
    categories are the non-NULL category rows of the first level.  Both levels
    are fixed-width hash aggregations with map-side combine (no per-group
    sets), and a streaming query keeps both in its state store.
    """
    per_category = (
        _windowed(actions, window)
        .groupBy(*keys, "ip", "window", "category_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_click()).alias("clicks"),
            F.count_if(is_view()).alias("views"),
            F.count("category_id").alias("hits"),
            F.min("unix_time").alias("first"),
            F.max("unix_time").alias("last"),
        )
    )
    per_window = per_category.groupBy(*keys, "ip", "window").agg(
        F.sum("events").alias("events"),
        F.sum("clicks").alias("clicks"),
        F.sum("views").alias("views"),
        F.count("category_id").cast("int").alias("category_count"),
        F.max("hits").alias("max_hits"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return per_window.select(
        *keys,
        "ip",
        *_bounds(),
        "events",
        "clicks",
        "views",
        "category_count",
        "max_hits",
        "first",
        "last",
        click_view_ratio("clicks", "views", zero_views).alias("ratio"),
    )


def window_event_counts(actions: DataFrame, window: WindowSpec = DEFAULT_WINDOW, keys: Sequence[str] = ()) -> DataFrame:
    """Actions per (keys, ip, window): ip, window_start, window_end, events."""
    return (
        _windowed(actions, window)
        .groupBy(*keys, "ip", "window")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(*keys, "ip", *_bounds(), "events")
    )


def click_view_counts(actions: DataFrame, window: WindowSpec = DEFAULT_WINDOW, keys: Sequence[str] = ()) -> DataFrame:
    """Clicks and views per (keys, ip, window) in one pass; zero where none."""
    return (
        _windowed(actions, window)
        .groupBy(*keys, "ip", "window")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_click()).alias("clicks"),
            F.count_if(is_view()).alias("views"),
        )
        .select(*keys, "ip", *_bounds(), "events", "clicks", "views")
    )


def category_hit_counts(actions: DataFrame, window: WindowSpec = DEFAULT_WINDOW, keys: Sequence[str] = ()) -> DataFrame:
    """Hits per (keys, ip, window, category_id).  The NULL category is a row with 0 hits."""
    return (
        _windowed(actions, window)
        .groupBy(*keys, "ip", "window", "category_id")
        .agg(F.count("category_id").alias("hits"))
        .select(*keys, "ip", *_bounds(), "category_id", "hits")
    )


def busiest_category_hits(actions: DataFrame, window: WindowSpec = DEFAULT_WINDOW, keys: Sequence[str] = ()) -> DataFrame:
    """Hit count of the most-hit category per (keys, ip, window); 0 if all are NULL."""
    return (
        category_hit_counts(actions, window, keys)
        .groupBy(*keys, "ip", "window_start", "window_end")
        .agg(F.max("hits").alias("max_hits"))
    )


def busiest_category_detail(actions: DataFrame, window: WindowSpec = DEFAULT_WINDOW, keys: Sequence[str] = ()) -> DataFrame:
    """The most-hit non-NULL category per (keys, ip, window), its hits and how many categories tie.

    Ties go to the smallest category in binary order.  Two aggregations, both
    with partial aggregation: categories grouped by their hit count, then the
    top hit count kept with its smallest category and the number sharing it.
    """
    hits = category_hit_counts(actions, window, keys).where(F.col("category_id").isNotNull())
    by_count = hits.groupBy(*keys, "ip", "window_start", "window_end", "hits").agg(
        F.min("category_id").alias("category_id"), F.count(F.lit(1)).alias("tied")
    )
    top = by_count.groupBy(*keys, "ip", "window_start", "window_end").agg(
        F.max(F.struct("hits", "category_id", "tied")).alias("top")
    )
    return top.select(*keys, "ip", "window_start", "top.category_id", "top.hits", "top.tied")


def action_type_counts(actions: DataFrame, window: WindowSpec = DEFAULT_WINDOW, keys: Sequence[str] = ()) -> DataFrame:
    """Counts of exactly-``click`` and exactly-``view`` actions per window; no zero rows."""
    return (
        _windowed(actions, window)
        .where(F.col("type").isin("click", "view"))
        .groupBy(*keys, "ip", "window", "type")
        .agg(F.count(F.lit(1)).alias("actions"))
        .select(*keys, "ip", *_bounds(), "type", "actions")
    )


def click_view_join(actions: DataFrame, window: WindowSpec = DEFAULT_WINDOW, keys: Sequence[str] = ()) -> DataFrame:
    """Click counts with their view counts: click-only windows stay (views NULL), view-only ones vanish.

    Gives the rows of :func:`left_join_counts` over the two typed count tables
    but in one aggregation, with no join and one shuffle.
    """
    return (
        click_view_counts(actions, window, keys)
        .where(F.col("clicks") > 0)
        .select(
            *keys,
            "ip",
            "window_start",
            "window_end",
            "clicks",
            F.when(F.col("views") > 0, F.col("views")).alias("views"),
        )
    )


def left_join_counts(clicks: DataFrame, views: DataFrame, on: Sequence[str] = ("ip", "window_start")) -> DataFrame:
    """Left outer equi-join of a click-count table (``clicks``) to a view-count table (``views``).

    For count tables that come from separate jobs.  Both sides are one row per
    key, so the join cannot multiply rows, and a skewed address is spread over
    its windows.
    """
    return clicks.join(views, list(on), "left")


def category_sets(actions: DataFrame, window: WindowSpec = DEFAULT_WINDOW, keys: Sequence[str] = ()) -> DataFrame:
    """Sorted distinct non-NULL categories per window, and how many."""
    return ip_profiles(actions, window, keys).select(
        *keys, "ip", "window_start", "window_end", "categories", "category_count"
    )


def type_filter(actions: DataFrame, action_type: str) -> DataFrame:
    """Actions of exactly one type; the match is case- and blank-sensitive."""
    return actions.where(F.col("type") == action_type)
