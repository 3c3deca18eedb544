"""The three detectors on made-up traffic, and every threshold at its edge."""

import pytest
from pyspark.sql import functions as F

from botsieve.config import COMBINED_STREAM, REASONS_PER_BATCH, CombinedRules, ReasonRules, WindowSpec
from botsieve.operators.detectors import detect_combined, detect_reasons
from fixtures import INSTANT, actions_frame


def _rows(ip, n, category=lambda i: "1000", kind=lambda i: "view"):
    return [(INSTANT, category(i), ip, kind(i)) for i in range(n)]


def test_volume_edges(spark):
    rows = _rows("a", 30) + _rows("b", 31)
    assert _ips_named(detect_combined(actions_frame(spark, rows), COMBINED_STREAM)) == ["b"]
    rows = _rows("c", 35) + _rows("d", 36)
    fired = detect_reasons(actions_frame(spark, rows), REASONS_PER_BATCH).where(F.col("reason") == "1")
    assert _ips_named(fired) == ["d"]


def test_spread_edges(spark):
    rows = _rows("a", 10, category=lambda i: str(1000 + i)) + _rows("b", 11, category=lambda i: str(1000 + i))
    assert _ips_named(detect_combined(actions_frame(spark, rows), COMBINED_STREAM)) == ["b"]


def test_repeat_edges(spark):
    rows = _rows("a", 6) + _rows("b", 7) + [(INSTANT, None, "c", "view")] * 9
    fired = detect_reasons(actions_frame(spark, rows), REASONS_PER_BATCH).where(F.col("reason") == "2")
    assert _ips_named(fired) == ["b"]


def test_ratio_edges(spark):

    def clicks(i):
        return "click"

    # exactly 5 clicks per view does not fire; 6 clicks and no views fires only when zero views read as one
    rows = _rows("five", 10, kind=clicks) + _rows("five", 2) + _rows("six", 6, kind=clicks)
    one = detect_combined(actions_frame(spark, rows), COMBINED_STREAM)
    null = detect_combined(actions_frame(spark, rows), COMBINED_STREAM.with_(zero_views="null"))
    assert _ips_named(one) == ["six"]
    assert _ips_named(null) == []
    # reason 3: exactly 30 clicks per view does not fire, 29 does; no clicks never fires
    rows = _rows("thirty", 30, kind=clicks) + _rows("thirty", 1) + _rows("under", 29, kind=clicks) + _rows("under", 1)
    rows += _rows("none", 3)
    fired = detect_reasons(actions_frame(spark, rows), REASONS_PER_BATCH.with_(max_category_hits=1000, max_events=1000))
    assert _ips_named(fired) == ["under"]
    above = REASONS_PER_BATCH.with_(max_category_hits=1000, max_events=1000, ratio_direction="above")
    rows = _rows("thirty", 30, kind=clicks) + _rows("thirty", 1) + _rows("over", 31, kind=clicks) + _rows("over", 1)
    assert _ips_named(detect_reasons(actions_frame(spark, rows), above)) == ["over"]


def test_window_edges_and_nulls(spark):
    # 299 and 300 fall in different 300 s windows; NULL ip or time never counts
    rows = [(299, "1", "a", "click")] * 31 + [(300, "1", "a", "click")] * 1
    rows += [(5, "1", None, "click")] * 40 + [(None, "1", "b", "click")] * 40
    flagged = detect_combined(actions_frame(spark, rows), COMBINED_STREAM).collect()
    assert [(r["ip"], int(r["window_start"].timestamp())) for r in flagged] == [("a", 0)]


def test_sliding_windows_expand(spark):
    from botsieve.operators.profiles import window_event_counts

    rows = [(250, "1", "a", "view")]
    counts = window_event_counts(actions_frame(spark, rows), WindowSpec(300, 100)).collect()
    assert sorted(int(r["window_start"].timestamp()) for r in counts) == [0, 100, 200]


def test_config_validation():
    with pytest.raises(ValueError):
        WindowSpec(100, 300)
    with pytest.raises(ValueError):
        CombinedRules(zero_views="zero")
    with pytest.raises(ValueError):
        ReasonRules(ratio_direction="sideways")


def _ips_named(df):
    return sorted(r["ip"] for r in df.select("ip").distinct().collect())
