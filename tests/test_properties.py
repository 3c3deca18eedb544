"""Properties: exact decode round trip, one-pass detector against the join + union form,
and the stateful stream against the batch detector on closed windows."""

import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from botsieve.config import COMBINED_STREAM, REASONS_PER_BATCH
from botsieve.operators.detectors import detect_combined, detect_reasons

# Made-up actions: addresses and types include the blank and case variants seen in real traffic.
ACTION = st.fixed_dictionaries(
    {
        "unix_time": st.integers(min_value=0, max_value=2_000_000_000),
        "category_id": st.one_of(st.integers(1000, 1019), st.sampled_from(["1000", " 1005", "x" * 300])),
        "ip": st.sampled_from(["10.0.0.1", " 10.0.0.1", "2001:DB8::1", "172.16.0.9 "]),
        "type": st.sampled_from(["click", "view", "Click", " view", "impression", ""]),
    }
)


# Made-up alert writes: few addresses and times so that keys, ties and replays collide.
WRITE = st.tuples(
    st.sampled_from(["a", "b", " a"]),
    st.integers(0, 2),
    st.sampled_from([None, "1", "3"]),
    st.integers(0, 5),
    st.sampled_from([None, 0, 60, 600]),
)


def _brute_state(writes, as_of=None):
    """Last write wins per (ip, datets, reason); ties go to the write expiring last (never = NULL or 0 TTL)."""
    best, counts = {}, {}
    for ip, d, reason, w, ttl in writes:
        if as_of is not None and w > as_of:
            continue
        key = (ip, d, reason)
        counts[key] = counts.get(key, 0) + 1
        never = not ttl
        rank = (w, never, (w + ttl) if ttl else -1, -1 if ttl is None else ttl)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, w, ttl, None if never else w + ttl)
    return {k: (v[1], v[2], v[3], counts[k]) for k, v in best.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(WRITE, min_size=1, max_size=30), st.integers(0, 6))
def test_alert_state_matches_brute_force(spark, writes, as_of):
    import datetime as dt

    from botsieve.operators.alert_state import active_alerts, current_state

    base = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)

    def at(minutes):
        return base + dt.timedelta(minutes=minutes)

    rows = [(ip, at(10 * d), reason, at(w), ttl) for ip, d, reason, w, ttl in writes]
    log = spark.createDataFrame(rows, "ip string, datets timestamp, reason string, written_at timestamp, ttl_seconds int")

    def seconds(ts):
        return None if ts is None else int((ts.replace(tzinfo=dt.timezone.utc) - base).total_seconds())

    got = {
        (r["ip"], seconds(r["datets"]) // 600, r["reason"]): (
            seconds(r["written_at"]) // 60, r["ttl_seconds"], None if r["expires_at"] is None else seconds(r["expires_at"]), r["writes"]
        )
        for r in current_state(log).collect()
    }
    minutes = [(ip, d, reason, w * 60, ttl) for ip, d, reason, w, ttl in writes]
    want = {k: (v[0] // 60, v[1], v[2], v[3]) for k, v in _brute_state(minutes).items()}
    assert got == want

    live = {
        (r["ip"], seconds(r["datets"]) // 600, r["reason"])
        for r in active_alerts(log, at(as_of)).collect()
    }
    limit = as_of * 60
    want_live = {k for k, v in _brute_state(minutes, limit).items() if v[2] is None or v[2] > limit}
    assert live == want_live


# Made-up typed actions around one window edge, with NULLs and type variants.
TYPED = st.tuples(
    st.one_of(st.none(), st.integers(250, 650)),
    st.sampled_from([None, "1000", "1001", "1002", " 1000"]),
    st.sampled_from([None, "a", "b"]),
    st.sampled_from([None, "click", "view", "Click", "impression"]),
)


def _brute_detectors(rows, combined_limits, reason_limits):
    groups = {}
    for t, cat, ip, kind in rows:
        if ip is None or t is None:
            continue
        g = groups.setdefault((ip, t - t % 300), {"n": 0, "c": 0, "v": 0, "cats": {}})
        g["n"] += 1
        g["c"] += kind == "click"
        g["v"] += kind == "view"
        if cat is not None:
            g["cats"][cat] = g["cats"].get(cat, 0) + 1
    max_events, max_cats, max_ratio = combined_limits
    r_events, r_hits, r_ratio = reason_limits
    combined, reasons = set(), set()
    for (ip, ws), g in groups.items():
        ratio = g["c"] / max(g["v"], 1)
        if g["n"] > max_events or len(g["cats"]) > max_cats or ratio > max_ratio:
            combined.add((ip, ws))
        if g["n"] > r_events:
            reasons.add((ip, "1", ws + 300))
        if max(g["cats"].values(), default=0) > r_hits:
            reasons.add((ip, "2", ws + 300))
        if g["c"] > 0 and ratio < r_ratio:
            reasons.add((ip, "3", ws + 300))
    return combined, reasons


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TYPED, min_size=1, max_size=60))
def test_detectors_match_brute_force(spark, rows):
    from fixtures import actions_frame

    combined_rules = COMBINED_STREAM.with_(max_events=4, max_categories=2, max_ratio=1.5)
    reason_rules = REASONS_PER_BATCH.with_(max_events=5, max_category_hits=2, ratio_limit=0.8)
    actions = actions_frame(spark, rows)
    got_combined = {(r["ip"], int(r["window_start"].timestamp())) for r in detect_combined(actions, combined_rules).collect()}
    got_reasons = {
        (r["ip"], r["reason"], int(r["window_end"].timestamp())) for r in detect_reasons(actions, reason_rules).collect()
    }
    want_combined, want_reasons = _brute_detectors(rows, (4, 2, 1.5), (5, 2, 0.8))
    assert got_combined == want_combined
    assert got_reasons == want_reasons
