"""Incidents of attack windows, and waits, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from bridgewatch.constants import BRIDGE, ZERO
from bridgewatch.operators import incidents as IN
from bridgewatch.operators.drift import feature_drift
from bridgewatch.operators.payouts import settlement_latency, unbacked_payouts

from .builders import START, addr, transfers

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture()
def many_ranges(spark):
    """Even few rows are dealt over all ranges, as many rows always are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def plain_incidents(logs, attacks):
    """logs: (token, ts, hash, log index, sender); attacks: {(token, window start): confidence}."""
    rows = defaultdict(list)
    for token, ts, tx, index, sender in logs:
        rows[token, ts.replace(second=0, microsecond=0)].append((ts.replace(microsecond=ts.microsecond // 1000 * 1000), tx, index, sender))
    out = []
    for token, start in sorted(attacks):
        if (token, start - MINUTE) in attacks:
            continue
        end = start
        while (token, end) in attacks:
            end += MINUTE
        windows = [start + i * MINUTE for i in range((end - start) // MINUTE)]
        inside = sorted(r for w in windows for r in rows[token, w])
        senders = defaultdict(list)
        for row in inside:
            senders[row[3]].append(row)
        top = max(senders, key=lambda s: (len(senders[s]), senders[s][0][:3], s))
        out.append((*token, start, end, len(windows), len(inside), len(senders), top, max(attacks[token, w] for w in windows)))
    return sorted(out)


def compared(got, logs, attacks):
    want = plain_incidents(logs, attacks)
    assert sorted(map(tuple, got.collect())) == want
    return want


def test_an_incident_spans_the_ranges_of_a_busy_token(spark, many_ranges):
    rows, attacks = [], {}
    for minute in range(400):
        for token in (("origin", "0xa"), ("destination", "0xa")):
            start = START + minute * MINUTE
            rows += [(token, start + dt.timedelta(seconds=s), f"{minute:05}{s}", 0, f"s{(minute * 7 + s) % 40}") for s in (1, 20)]
            # The busy token is attacked for over six hours, with two breaks.
            if (minute not in (3, 390)) if token[0] == "origin" else minute % 97 == 5:
                attacks[token, start] = 0.5 + minute / 1000
    logs = spark.createDataFrame(
        [(*token, ts, tx, index, sender, BRIDGE) for token, ts, tx, index, sender in rows],
        "chain string, address string, ts timestamp, transaction_hash string, log_index long, sender string, receiver string",
    )
    marked = spark.createDataFrame(
        [(*token, int(start.replace(tzinfo=dt.UTC).timestamp()) * 1000, 2, c) for (token, start), c in attacks.items()],
        "chain string, address string, ws long, tx_count long, confidence double",
    )
    want = compared(IN.attack_incidents(logs, marked), rows, attacks)
    assert max(w[4] for w in want) == 386 and len(want) == 8


def test_waits_with_ties_and_single_rows(spark):
    user, other = addr(1), addr(2)
    rows = [("origin", 1000 * i, user, BRIDGE, 5) for i in range(4)]
    rows += [("destination", 1000 * i + wait, ZERO, user, 5) for i, wait in enumerate((60_000, 60_001, 60_001))]
    rows += [("destination", 5000, other, BRIDGE, 7), ("origin", 2000, BRIDGE, other, 7), ("origin", 9000, BRIDGE, other, 7)]
    rows += [("origin", 0, ZERO, BRIDGE, 9), ("destination", 0, ZERO, BRIDGE, 9)]
    t = transfers(spark, rows)
    got = {r.direction: tuple(r)[2:] for r in settlement_latency(t).collect()}
    assert got == {"to_destination": (4, 3, 1, 60.001, 60.001, 60.001), "to_origin": (1, 1, 1, -3.0, -3.0, -3.0)}
    extra = unbacked_payouts(t).collect()
    assert [(r.kind, r.account, r.ts) for r in extra] == [("release", other, START + dt.timedelta(seconds=9))]
    assert settlement_latency(t.where("amount = 0")).count() == 0
