"""Small transfer tables built by the tests themselves.

Addresses, hashes and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bridgewatch.constants import BRIDGE, ZERO
from bridgewatch.schemas import TRANSFERS

START = dt.datetime(2024, 1, 1, 12, 0, 0)


def addr(n: int) -> str:
    """0x followed by the decimal digits of n, zero-padded to 40."""
    return "0x" + str(n).zfill(40)


def tx_hash(seq: int) -> str:
    return "0x" + str(seq).zfill(64)


def transfers(spark, rows):
    """rows: (chain, ms offset from START, sender, receiver, amount[, block])."""
    out = []
    for seq, r in enumerate(rows):
        chain, offset_ms, sender, receiver, amount = r[:5]
        block = r[5] if len(r) > 5 else seq
        ts = START + dt.timedelta(milliseconds=offset_ms)
        out.append((chain, tx_hash(seq), 0, block, ts, ts, sender, receiver, Decimal(amount)))
    return spark.createDataFrame(out, TRANSFERS)


def origin_rows(events, receiver=BRIDGE):
    """events: (ms offset, sender number) -> origin transfers to ``receiver``."""
    return [("origin", ms, addr(s), receiver, 1) for ms, s in events]


__all__ = ["BRIDGE", "ZERO", "START", "addr", "tx_hash", "transfers", "origin_rows"]
