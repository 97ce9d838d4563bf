"""The detector's traffic scenarios, each alone in one window, give the
expected features and top sender."""

from __future__ import annotations

import math

import pytest

from bridgewatch.operators import features as FT

from .builders import addr, origin_rows, transfers


def scenario(name):
    if name == "normal":
        senders = list(range(1, 11)) + [1, 3, 5, 7, 9]
        return [(i * 1200, s) for i, s in enumerate(senders)], "0x" + "b" * 40
    if name == "flood":
        return [(b * 1001, 57005) for b in range(7) for _ in range(800)], "0x" + "b" * 40
    if name == "sybil":
        return [(0, s) for s in range(10000, 10500)], "0x" + "f" * 40
    if name == "bot":
        return [(i * 100, 48879) for i in range(200)], "0x" + "b" * 40
    if name == "recovery":
        senders = [2, 4, 6, 8, 10, 12, 2, 4, 8, 6]
        return [(i * 1500, s) for i, s in enumerate(senders)], "0x" + "b" * 40
    if name == "flash":
        return [(b * 400, 51966) for b in range(5) for _ in range(500)], "0x" + "b" * 40
    if name == "coordinated":
        return [(r * 1001, s) for r in range(5) for s in (57005, 48879, 51966) for _ in range(200)], "0x" + "b" * 40
    if name == "single":
        return [(0, 1)], "0x" + "b" * 40
    raise KeyError(name)


# count, senders, receivers, pairs, peak second, min gap, std gap, top share,
# pair ratio, entropy, top sender
EXPECTED = {
    "normal": (15, 10, 1, 10, 1, 1.2, 0.0, 0.133333, 0.133333, 3.240224, 9),
    "flood": (5600, 1, 1, 1, 800, 0.0, 0.032751, 1.0, 1.0, 0.0, 57005),
    "sybil": (500, 500, 1, 500, 500, 0.0, 0.0, 0.002, 0.002, 8.965784, 10499),
    "bot": (200, 1, 1, 1, 10, 0.1, 0.0, 1.0, 1.0, 0.0, 48879),
    "recovery": (10, 6, 1, 6, 1, 1.5, 0.0, 0.2, 0.2, 2.521928, 8),
    "flash": (2500, 1, 1, 1, 1500, 0.0, 0.015990, 1.0, 1.0, 0.0, 51966),
    "coordinated": (3000, 3, 1, 3, 600, 0.0, 0.036533, 0.333333, 0.333333, 1.584963, 51966),
    "single": (1, 1, 1, 1, 1, 60.0, 0.0, 1.0, 1.0, 0.0, 1),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_scenario(spark, name):
    events, receiver = scenario(name)
    df = transfers(spark, origin_rows(events, receiver))
    rows = FT.window_features(df, with_talkers=True).collect()
    assert len(rows) == 1
    r = rows[0]
    n, s, rc, p, peak, gmin, gstd, share, ratio, ent, top = EXPECTED[name]
    assert (r.tx_count, r.unique_senders, r.unique_receivers, r.active_pairs, r.max_tx_in_1sec) == (n, s, rc, p, peak)
    assert r.min_interarrival == pytest.approx(gmin, abs=1e-9)
    assert r.std_interarrival == pytest.approx(gstd, abs=5e-7)
    assert r.top_sender_share == pytest.approx(share, abs=5e-7)
    assert r.same_pair_ratio == pytest.approx(ratio, abs=5e-7)
    assert r.sender_entropy == pytest.approx(ent, abs=5e-7)
    assert r.avg_tx_per_sec == pytest.approx(n / 60)
    assert r.sin_hour == pytest.approx(0.0, abs=1e-12)
    assert r.cos_hour == pytest.approx(-1.0)
    assert r.rate_deviation == pytest.approx(n - 35)
    assert r.top_sender == addr(top)


def test_boundary_split(spark):
    """A run of 200 rows starting 9 s into a 20-second window splits 110/90."""
    events = [(9000 + i * 100, 48879) for i in range(200)]
    df = transfers(spark, origin_rows(events))
    rows = sorted(FT.window_features(df, window_seconds=20).collect(), key=lambda r: r.window_start)
    assert [r.tx_count for r in rows] == [110, 90]


def test_midnight_window_and_boundary_row(spark):
    """A row exactly on a boundary opens the next window; a window ending at
    midnight has hour 0."""
    from .builders import START

    to_midnight = int((START.replace(hour=23, minute=59, second=30) - START).total_seconds() * 1000)
    events = [(to_midnight, 1), (to_midnight + 30000, 2)]
    df = transfers(spark, origin_rows(events))
    rows = sorted(FT.window_features(df).collect(), key=lambda r: r.window_start)
    assert [r.tx_count for r in rows] == [1, 1]
    assert rows[0].window_end.hour == 0 and rows[0].cos_hour == pytest.approx(1.0)
    assert rows[1].window_start == rows[0].window_end


def test_two_row_window(spark):
    df = transfers(spark, origin_rows([(0, 1), (500, 2)]))
    r = FT.window_features(df).collect()[0]
    assert r.min_interarrival == pytest.approx(0.5)
    assert r.std_interarrival == 0.0
    assert r.sender_entropy == pytest.approx(1.0)
    assert math.isclose(r.top_sender_share, 0.5)
