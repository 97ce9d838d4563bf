"""Window features agree with a direct computation on random small inputs,
and obey their laws whatever the partitioning."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from bridgewatch.operators import features as FT

from .builders import START, addr, transfers

EVENT = st.tuples(st.integers(0, 179_999), st.integers(1, 4), st.integers(1, 3))


def direct(events):
    """The features of each 60 s window straight from their definitions."""
    out = {}
    by_window = {}
    for ms, s, r in events:
        by_window.setdefault(ms - ms % 60000, []).append((ms, s, r))
    for ws, rows in by_window.items():
        n = len(rows)
        times = sorted(ms for ms, _, _ in rows)
        gaps = [(b - a) / 1000 for a, b in zip(times, times[1:])]
        senders = Counter(s for _, s, _ in rows)
        pairs = Counter((s, r) for _, s, r in rows)
        seconds = Counter(ms // 1000 for ms, _, _ in rows)
        mean = sum(gaps) / len(gaps) if gaps else 0
        out[ws] = dict(
            tx_count=n,
            unique_senders=len(senders),
            unique_receivers=len({r for _, _, r in rows}),
            active_pairs=len(pairs),
            max_tx_in_1sec=max(seconds.values()),
            min_interarrival=min(gaps) if gaps else 60.0,
            std_interarrival=math.sqrt(sum((g - mean) ** 2 for g in gaps) / len(gaps)) if gaps else 0.0,
            top_sender_share=max(senders.values()) / n,
            same_pair_ratio=max(pairs.values()) / n,
            sender_entropy=-sum((c / n) * math.log2(c / n) for c in senders.values()),
        )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENT, min_size=1, max_size=40), st.integers(1, 5))
def test_matches_direct_computation(spark, events, parts):
    rows = [("origin", ms, addr(s), addr(100 + r), 1) for ms, s, r in events]
    df = transfers(spark, rows).repartition(parts)
    feats = FT.window_features(df).withColumn("wms", F.unix_millis("window_start"))
    base = feats.sparkSession.range(1).select(F.unix_millis(F.lit(START)).alias("b")).first()["b"]
    got = {r.wms - base: r for r in feats.collect()}
    want = direct(events)
    assert len(got) == len(want)
    for ws, w in want.items():
        g = got[ws]
        for k, v in w.items():
            assert math.isclose(getattr(g, k), v, rel_tol=1e-9, abs_tol=1e-9), (k, getattr(g, k), v)
        assert g.same_pair_ratio <= g.top_sender_share <= 1
        assert 0 <= g.sender_entropy <= math.log2(g.unique_senders) + 1e-12
        assert max(g.unique_senders, g.unique_receivers) <= g.active_pairs <= g.tx_count


KEYED_EVENT = st.tuples(st.integers(0, 179_999), st.integers(1, 4), st.integers(1, 3), st.sampled_from(["origin", "destination"]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(KEYED_EVENT, min_size=1, max_size=40), st.integers(1, 5))
def test_keyed_windows_match_direct_computation_per_key(spark, events, parts):
    rows = [(chain, ms, addr(s), addr(100 + r), 1) for ms, s, r, chain in events]
    df = transfers(spark, rows).repartition(parts)
    feats = FT.window_features(df, keys=["chain"]).withColumn("wms", F.unix_millis("window_start"))
    base = feats.sparkSession.range(1).select(F.unix_millis(F.lit(START)).alias("b")).first()["b"]
    got = {(r.chain, r.wms - base): r for r in feats.collect()}
    want = {}
    for chain in ("origin", "destination"):
        mine = [(ms, s, r) for ms, s, r, c in events if c == chain]
        want.update({(chain, ws): w for ws, w in direct(mine).items()})
    assert set(got) == set(want)
    for key, w in want.items():
        for k, v in w.items():
            assert math.isclose(getattr(got[key], k), v, rel_tol=1e-9, abs_tol=1e-9), (key, k, getattr(got[key], k), v)
