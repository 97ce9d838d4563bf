"""Overdue mints and 256-bit reconciliation against plain Python.

Hashes, addresses and amounts in built rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from bridgewatch.constants import BRIDGE, BRIDGE_TOKENS, ZERO
from bridgewatch.plans import ledger
from bridgewatch.plans.common import tables
from bridgewatch.schemas import FEED, SETTLED_LOGS
from bridgewatch.sources.logs import reconcile_settled_logs
from bridgewatch.sources.store import RunStore
from bridgewatch.streaming import overdue as OV

from .builders import START, addr, tx_hash

LIMIT = dt.timedelta(minutes=5)


def word(amount: int) -> str:
    return f"0x{amount:064X}"


def log(n, seconds, chain="origin", user=1, amount=5, token=None, deposit=True):
    sender, receiver = (addr(user), BRIDGE.upper().replace("X", "x")) if deposit else (ZERO, addr(user))
    return (chain, token or BRIDGE_TOKENS[chain], tx_hash(n), 0, n, START + dt.timedelta(seconds=seconds), sender, receiver, word(amount))


def mint(n, seconds, **more):
    return log(n, seconds, "destination", deposit=False, **more)


def plain_overdue(rows):
    """Deposits whose mint of the same place is missing or past the limit."""
    sides = defaultdict(lambda: ([], []))
    for r in rows:
        chain, token, tx, index, _, ts, sender, receiver, data = r
        sender, receiver = sender.lower(), receiver.lower()
        if token.lower() != BRIDGE_TOKENS[chain] or len(data) != 66:
            continue
        if chain == "origin" and receiver == BRIDGE and sender not in (BRIDGE, ZERO):
            sides[sender, int(data, 16)][0].append((ts, tx.lower(), index))
        if chain == "destination" and sender == ZERO and receiver not in (BRIDGE, ZERO):
            sides[receiver, int(data, 16)][1].append((ts, tx.lower(), index))
    out = []
    for (user, amount), (deposits, mints) in sides.items():
        mints.sort()
        for place, (ts, tx, index) in enumerate(sorted(deposits)):
            if place >= len(mints) or mints[place][0] > ts + LIMIT:
                out.append((tx, index, ts, user, str(amount), ts + LIMIT))
    return sorted(out)


@pytest.fixture()
def watch(spark):
    store = RunStore(spark, "overdue-test")

    def run(rows):
        spark.createDataFrame(rows, SETTLED_LOGS).write.mode("append").parquet(store.path("landed"))
        OV.start_overdue_mints(
            OV.settled_log_stream(spark, store.path("landed")), store.path("out"), store.path("checkpoint")
        ).awaitTermination()
        return sorted(map(tuple, store.read("out", OV.OVERDUE).collect()))

    return run


def test_overdue_mints_are_reported_when_their_limit_passes(watch):
    first = [
        log(1, 0), log(2, 10), mint(3, 20), log(4, 30, amount=2**256 - 1), mint(5, 40, user=2), log(6, 50, user=2),
        log(7, 60, user=3), mint(8, 360, user=3), log(9, 60, user=4), mint(10, 360.001, user=4), log(11, 70, user=4),
    ]
    # Another token's traffic moves the clock past the limits of the first deposits.
    other = log(12, 1000, token="0x" + "7" * 40)
    got = watch([*first, other])
    assert [r[0] for r in got] == [tx_hash(n) for n in (2, 4, 9, 11)]
    assert got == plain_overdue(first)
    # After a restart a late mint withdraws nothing, and settles the reported deposit, not the next one.
    second = [mint(13, 1100), log(14, 1200), mint(15, 1210), log(16, 1300), log(17, 9000, user=5)]
    assert watch(second) == plain_overdue(first + second[:-1])


def test_overdue_mints_of_the_table(spark, small_dir, watch):
    rows = [tuple(r) for r in tables(spark, small_dir).settled_logs.select(*SETTLED_LOGS.fieldNames()).orderBy("ts").collect()]
    half = len(rows) // 2
    end = log(0, 10**8 * 2, token="0x" + "7" * 40)
    watch(rows[:half])
    want = plain_overdue(rows)
    assert watch([*rows[half:], end]) == want and want


def test_overdue_queues_are_kept_in_groups(spark):
    """A state entry for each user and amount would cost a Python call for each."""
    store = RunStore(spark, "overdue-test")
    rows = [log(n, n, user=n + 1, amount=n % 3) for n in range(200)] + [mint(200 + n, n + 9, user=n + 1, amount=n % 3) for n in range(0, 200, 2)]
    rows.sort(key=lambda row: row[5])
    seen = []
    for part in (rows[:150], [*rows[150:], log(999, 9000, token="0x" + "7" * 40)]):
        spark.createDataFrame(part, SETTLED_LOGS).write.mode("append").parquet(store.path("landed"))
        query = OV.overdue_mints(OV.settled_log_stream(spark, store.path("landed")), groups=4).writeStream.option(
            "checkpointLocation", store.path("checkpoint")).trigger(availableNow=True).start(store.path("out"), "parquet")
        query.awaitTermination()
        seen += [op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"]]
    assert 0 < max(seen) <= 4
    assert sorted(map(tuple, store.read("out", OV.OVERDUE).collect())) == plain_overdue(rows)


def plain_reconciled(settled, copies):
    logs = {
        (r[0], r[2].lower(), r[3]): (r[6].lower(), r[7].lower(), int(r[8], 16))
        for r in settled if r[1].lower() == BRIDGE_TOKENS[r[0]] and len(r[8]) == 66
    }
    feed = defaultdict(set)
    for chain, tx, index, (sender, receiver, value) in copies:
        if sender and receiver and value and value.isascii() and value.isdigit() and int(value) < 2**256:
            feed[chain, tx.lower(), index].add((sender.lower(), receiver.lower(), int(value)))
    out = []
    for key in logs.keys() | feed.keys():
        side = "log_only" if key not in feed else "feed_only" if key not in logs else None if feed[key] == {logs[key]} else "mismatch"
        if side:
            least = str(min(c[2] for c in feed[key])) if key in feed else None
            out.append((*key, side, str(logs[key][2]) if key in logs else None, least))
    return sorted(out, key=repr)


def test_amounts_of_all_sizes_are_compared_exactly(spark):
    top = 2**256 - 1
    logs = [log(n, n, amount=a) for n, a in enumerate((0, 7, top, top, 10**40, 9, 3))]
    values = ["000", "007", str(top), str(top - 1), str(10**40), "1" * 78, "٣"]
    copies = [(tx_hash(n), "origin", 0, n, START, START, (addr(1).upper().replace("X", "x"), BRIDGE, v)) for n, v in enumerate(values)]
    copies += [(tx_hash(4), "origin", 0, 4, START, START, (addr(1), BRIDGE, "99")), (tx_hash(50), "origin", 0, 50, START, START, (addr(1), BRIDGE, "1"))]
    feed = spark.createDataFrame(copies, FEED)
    got = reconcile_settled_logs(spark.createDataFrame(logs, SETTLED_LOGS), feed.limit(0), feed).collect()
    assert sorted(map(tuple, got), key=repr) == plain_reconciled(logs, [(c[1], c[0], c[2], c[6]) for c in copies])
    assert {r.transaction_hash: r.side for r in got} == {tx_hash(3): "mismatch", tx_hash(4): "mismatch", tx_hash(5): "mismatch", tx_hash(6): "log_only", tx_hash(50): "feed_only"}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_settled_logs_against_both_feeds(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    t = tables(spark, data_dir)
    copies = t.pushed_transfers.unionByName(t.polled_transfers).select("chain", "transaction_hash", "log_index", "return_values").collect()
    settled = t.settled_logs.select(*SETTLED_LOGS.fieldNames()).collect()
    got = ledger.reconcile_settled_logs(spark, data_dir).collect()
    assert sorted(map(tuple, got), key=repr) == plain_reconciled(settled, copies) and got


def test_each_copy_is_grouped_as_one_value(spark):
    """Values grouped apart each add to what the exchange carries."""
    logs = [log(n, n) for n in range(3)]
    logs.append((*log(3, 3)[:6], None, BRIDGE, word(5)))
    pairs = [(0, 1, 2), (0, 2, 1), (1, 1, None), (1, 1, None), (2, 1, None), (2, 0, None), (3, 1, None)]
    copies = [
        (tx_hash(n), "origin", 0, n, START, START, (addr(a), BRIDGE if b is None else addr(b), "5")) for n, a, b in pairs
    ]
    feed = spark.createDataFrame(copies, FEED)
    got = reconcile_settled_logs(spark.createDataFrame(logs, SETTLED_LOGS), feed, feed)
    assert {r.transaction_hash: (r.side, r.log_amount, r.feed_amount) for r in got.collect()} == {
        tx_hash(n): ("mismatch", "5", "5") for n in (0, 2, 3)
    }
    plan = got._jdf.queryExecution().executedPlan().toString()
    first = next(line for line in plan.splitlines() if "functions=[partial_" in line)
    assert first.count("partial_") == 2
