"""Routing truth table, settlement counts, ledger cases and rank matching."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from bridgewatch.operators import routing as RT
from bridgewatch.operators.ranking import running_sum
from bridgewatch.schemas import TOKEN_CALLS

from .builders import BRIDGE, ZERO, START, addr, transfers

USER, OTHER = addr(7), addr(8)

TRUTH = [
    (USER, BRIDGE, "deposit", "redeem"),
    (BRIDGE, USER, "bridge_back", "other"),
    (BRIDGE, BRIDGE, "bridge_back", "other"),
    (BRIDGE, ZERO, "bridge_back", "other"),
    (ZERO, BRIDGE, "deposit", "mint"),
    (ZERO, USER, "other", "mint"),
    (USER, OTHER, "other", "other"),
]


def test_routing_truth_table(spark):
    rows = []
    for s, r, _, _ in TRUTH:
        rows += [("origin", 0, s, r, 1), ("destination", 0, s, r, 1)]
    routed = RT.route(transfers(spark, rows)).collect()
    got = {(x.chain, x.sender, x.receiver): x.route for x in routed}
    for s, r, o, d in TRUTH:
        assert got[("origin", s, r)] == o
        assert got[("destination", s, r)] == d


def test_mixed_case_never_matters(spark):
    from bridgewatch.operators.ingest import ingest_transfers
    from bridgewatch.schemas import FEED

    ts = START
    # Two copies of one made-up event, one per feed, differing only in case.
    pushed = spark.createDataFrame(
        [("0x" + "1" * 64, "origin", 0, 1, ts, ts, (USER.upper().replace("0X", "0x"), BRIDGE.upper().replace("0X", "0x"), "5"))], FEED
    )
    polled = spark.createDataFrame([("0x" + "1" * 64, "origin", 0, 1, ts, ts, (USER, BRIDGE, "5"))], FEED)
    t = ingest_transfers(pushed, polled).collect()
    assert len(t) == 1 and t[0].sender == USER and t[0].receiver == BRIDGE


def test_settlement_count_law(spark):
    rows = [("origin", 0, USER, BRIDGE, 5), ("origin", 1, ZERO, BRIDGE, 5), ("destination", 2, USER, BRIDGE, 3),
            ("destination", 3, ZERO, USER, 5), ("origin", 4, BRIDGE, USER, 3)]
    routed = RT.route(transfers(spark, rows))
    acts = RT.settlement_actions(routed).collect()
    assert len(acts) == 1 + 3
    assert sorted(a.action for a in acts) == ["approve", "burn", "mint", "release"]
    release = [a for a in acts if a.action == "release"][0]
    assert release.account == USER and release.target_chain == "origin" and release.amount == Decimal(3)


def test_gas_limits(spark):
    rows = [("origin", 0, USER, BRIDGE, 5), ("destination", 1, USER, BRIDGE, 3)]
    acts = RT.settlement_actions(RT.route(transfers(spark, rows)))
    est = spark.createDataFrame([("mint", 50000), ("release", 50000), ("burn", 41)], "action string, estimate bigint")
    got = {r.action: r.gas_limit for r in RT.with_gas_limits(acts, est).collect()}
    assert got == {"mint": 50000, "approve": 60000, "burn": 41, "release": 60000}
    none = {r.action: r.gas_limit for r in RT.with_gas_limits(acts).collect()}
    assert none["approve"] == 60000 and none["mint"] is None


def calls(spark, rows):
    out = []
    for i, (caller, method, owner, counterparty, amount, ok) in enumerate(rows):
        out.append((i, "destination", START, caller, method, owner, counterparty, Decimal(amount), ok))
    return spark.createDataFrame(out, TOKEN_CALLS)


def test_running_sum_across_days_equals_plain_window(spark):
    """A hot key spread over several days, a quiet key and a null key: the
    two-level bucketed running sum equals a single window's running sum."""
    rng = random.Random(11)
    rows = []
    for i in range(600):
        key = "hot" if i % 5 else rng.choice(["quiet", None])
        second = rng.randrange(0, 4 * 86400)
        rows.append((key, second, i, rng.randrange(-50, 100)))
    rows += [("hot", 86399, 10_000, 7), ("hot", 86400, 10_001, 3)]  # both sides of a day boundary
    df = spark.createDataFrame(rows, "k string, sec long, seq long, v long").repartition(5)
    got = running_sum(df, ["k"], F.col("sec"), ["sec", "seq"], F.col("v"), "acc", span=86400)
    plain = Window.partitionBy("k").orderBy("sec", "seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("acc", F.sum("v").over(plain))
    assert sorted(got.select("seq", "acc").collect()) == sorted(want.select("seq", "acc").collect())
