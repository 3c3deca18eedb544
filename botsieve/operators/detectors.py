"""The detectors: combined (any rule flags the window) and reason-coded (a row per rule).

Both take typed actions and are plain DataFrame transforms, so they run on
batch tables, inside ``foreachBatch`` and as stateful streaming aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.config import CombinedRules, ReasonRules
from botsieve.operators import rules as R
from botsieve.operators.profiles import window_counts


def combined_rule_columns(rules: CombinedRules) -> dict[str, Column]:
    """The three rules over a profile, by name, in reporting order."""
    return {
        "volume": R.volume("events", rules.max_events),
        "spread": R.category_spread("category_count", rules.max_categories),
        "ratio": R.ratio_above("clicks", "views", rules.max_ratio, rules.zero_views),
    }


def combined_flag(rules: CombinedRules) -> Column:
    """OR of the combined rules; a NULL ratio does not hide another hit."""
    cols = list(combined_rule_columns(rules).values())
    return R.fired(cols[0] | cols[1] | cols[2])


def flag_profiles(profiles: DataFrame, rules: CombinedRules) -> DataFrame:
    """Profiles that the combined detector flags."""
    return profiles.where(combined_flag(rules))


def detect_combined(actions: DataFrame, rules: CombinedRules, keys: Sequence[str] = ()) -> DataFrame:
    """Flagged (keys, ip, window): keys, ip, window_start, window_end.

    :func:`window_counts`, two fixed-width hash aggregations, then a filter.  A
    stream keeps both in its state store until the watermark closes the window,
    so no state row grows with the categories a client sends.
    """
    counts = window_counts(actions, rules.window, keys, rules.zero_views)
    return flag_profiles(counts, rules).select(*keys, "ip", "window_start", "window_end")


def explain_alerts(profiles: DataFrame, rules: CombinedRules) -> DataFrame:
    """Flagged profiles with ``rules``: the names of the rules that fire, in order."""
    named = combined_rule_columns(rules)
    fired = F.filter(
        F.array(*[F.when(R.fired(col), F.lit(name)) for name, col in named.items()]), lambda x: x.isNotNull()
    )
    return (
        profiles.withColumn("rules", fired)
        .where(F.size("rules") > 0)
        .select("ip", "window_start", "events", "category_count", "clicks", "views", "ratio", "rules")
    )


def policy_disagreements(profiles: DataFrame, rules: CombinedRules) -> DataFrame:
    """Profiles flagged under exactly one zero-view policy, with the policy that flags them."""
    one = combined_flag(rules.with_(zero_views="one"))
    null = combined_flag(rules.with_(zero_views="null"))
    return profiles.where(one != null).select(
        "ip", "window_start", "clicks", "views", F.when(one, F.lit("one")).otherwise(F.lit("null")).alias("flagged_by")
    )


def reason_profiles(actions: DataFrame, rules: ReasonRules, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, ip, window): events, clicks, views and the busiest category's hits."""
    return window_counts(actions, rules.window, keys)


def reason_codes(rules: ReasonRules) -> Column:
    """The fired reason codes of a reason profile, as an array of "1", "2", "3"."""
    ratio = (R.ratio_below if rules.ratio_direction == "below" else R.ratio_beyond)(
        "clicks", "views", rules.ratio_limit
    )
    codes = [
        (R.volume("events", rules.max_events), "1"),
        (R.category_repeat("max_hits", rules.max_category_hits), "2"),
        (ratio, "3"),
    ]
    return F.filter(F.array(*[F.when(R.fired(c), F.lit(code)) for c, code in codes]), lambda x: x.isNotNull())


def detect_reasons(actions: DataFrame, rules: ReasonRules, keys: Sequence[str] = ()) -> DataFrame:
    """One row per fired rule: keys, ip, window_start, window_end, reason.

    The three rules are evaluated on one profile and the fired codes exploded,
    which gives the rows of a union of three rule queries with one pass.
    """
    return reason_profiles(actions, rules, keys).select(
        *keys, "ip", "window_start", "window_end", F.explode(reason_codes(rules)).alias("reason")
    )
