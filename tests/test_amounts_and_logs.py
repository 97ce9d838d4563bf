"""Exact amount conversions and 256-bit log decoding, against Python
integers."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from bridgewatch.constants import APPROVAL_TOPIC, TRANSFER_TOPIC
from bridgewatch.functions import amounts as A
from bridgewatch.operators import features as FT
from bridgewatch.schemas import CHAIN_LOGS
from bridgewatch.sources import logs as LOGS

from .builders import START


def test_base_units_edges(spark):
    vals = ["0", "1", str(2**64), "9" * 38, "1" + "0" * 38, str(2**256 - 1), None, "-1", "1.5", " 1", "1\n", "1\u0085", "1\u2028"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.a for r in df.select(A.base_units("v").alias("a")).collect()]
    assert got[:4] == [Decimal(0), Decimal(1), Decimal(2**64), Decimal("9" * 38)]
    assert got[4:] == [None] * 9


def test_tokens_round_trip(spark):
    vals = [0, 1, 10**18, 2**64, 10**20 - 1, 10**38 - 1]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "a decimal(38,0)")
    rows = df.select("a", A.tokens("a").alias("t"), A.tokens_text("a").alias("s")).collect()
    for v, r in zip(vals, rows):
        whole, frac = divmod(v, 10**18)
        assert r.s == f"{whole}.{frac:018d}"
        assert r.t == (Decimal(r.s) if v < 10**20 else None)
    back = df.select(A.parse_tokens(A.tokens_text("a"))[0].alias("b")).collect()
    assert [r.b for r in back] == [Decimal(v) for v in vals]


def test_parse_tokens_reasons(spark):
    cases = {
        None: "null_or_empty", "": "null_or_empty", "  ": "null_or_empty", "1.5": None, " 2 ": None, ".5": None,
        "5.": "malformed", "-5": "malformed", "1e3": "malformed", "1,5": "malformed", "12 ETH": "malformed",
        "٣٥": "malformed", "0.1234567890123456789": "too_many_decimals", "1" * 21: "too_large", "0": None,
        "12\u0085": "malformed", "12\u2028": "malformed", "12\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    a, r = A.parse_tokens("t")
    got = {row.t: (row.a, row.r) for row in df.select("t", a.alias("a"), r.alias("r")).collect()}
    for text, reason in cases.items():
        assert got[text][1] == reason, text
    assert got["1.5"][0] == Decimal(15 * 10**17) and got[".5"][0] == Decimal(5 * 10**17)


def _word(n: int) -> str:
    return "0x" + format(n, "064x")


def test_decode_matches_python_integers(spark):
    rng = random.Random(7)
    values = [0, 1, 2**64 - 1, 2**64, 10**38, 2**256 - 1]
    values += [10**18 - 1, 2 * 10**18 - 1, 1999999500000000000, 10**36 - 1, 3 * 10**54 - 1] + [rng.getrandbits(256) for _ in range(30)]
    a, b = "0x" + "ab" * 20, "0x" + "Cd" * 20
    rows = []
    for i, v in enumerate(values):
        topic = TRANSFER_TOPIC if i % 2 else APPROVAL_TOPIC.upper().replace("0X", "0x")
        rows.append(("origin", "0xc", "0x" + "1" * 64, i, i, START, [topic, "0x" + "0" * 24 + a[2:], "0x" + "0" * 24 + b[2:]], _word(v)))
    # Malformed logs, made up for the test: short data, too few topics, bad hex.
    rows.append(("origin", "0xc", "0x" + "2" * 64, 0, 1, START, [TRANSFER_TOPIC, _word(1)], _word(5)))
    rows.append(("origin", "0xc", "0x" + "2" * 64, 1, 1, START, [TRANSFER_TOPIC, _word(1), _word(2)], "0x12"))
    rows.append(("origin", "0xc", "0x" + "2" * 64, 2, 1, START, [TRANSFER_TOPIC, _word(1), "0x" + "z" * 64], _word(5)))
    rows.append(("origin", "0xc", "0x" + "2" * 64, 3, 1, START, ["0x" + "9" * 64, _word(1)], "0x"))
    logs = spark.createDataFrame(rows, CHAIN_LOGS)
    got = {r.log_index: r for r in LOGS.decode_logs(logs).collect() if r.transaction_hash.endswith("1")}
    for i, v in enumerate(values):
        assert got[i].amount_text == str(v)
        assert got[i].party_a == a and got[i].party_b == b.lower()
        assert got[i].event == ("Transfer" if i % 2 else "Approval")
    rejected = {r.log_index: r.reason for r in LOGS.rejected_logs(logs).collect()}
    assert rejected == {0: "bad_topic_count", 1: "bad_data", 2: "bad_topic"}


def _transfer_log(token, tx, index, when, sender, receiver, data=None, topic=TRANSFER_TOPIC):
    pad = lambda a: "0x" + "0" * 24 + a[2:]
    return ("origin", token, tx, index, 1, when, [topic, pad(sender), pad(receiver)], data or _word(1))


def test_token_window_features_split_tokens_and_drop_repeats(spark):
    token_a, token_b = "0x" + "A1" * 20, "0x" + "b2" * 20
    s1, s2, r1 = "0x" + "11" * 20, "0x" + "22" * 20, "0x" + "33" * 20
    at = lambda ms: START + timedelta(milliseconds=ms)
    rows = [
        _transfer_log(token_a, "0x" + "1" * 64, 0, at(0), s1, r1),
        _transfer_log(token_a, "0x" + "1" * 64, 0, at(0), s1, r1),  # the same event delivered twice
        _transfer_log(token_a, "0x" + "1" * 64, 1, at(250), s1, r1),
        _transfer_log(token_a, "0x" + "2" * 64, 0, at(1500), s2, r1),
        _transfer_log(token_a, "0x" + "3" * 64, 0, at(1600), s2, s1, topic=APPROVAL_TOPIC),
        _transfer_log(token_b, "0x" + "4" * 64, 0, at(400), s2, r1),
        # Malformed log, made up for the test: the data word is cut short.
        _transfer_log(token_b, "0x" + "5" * 64, 0, at(500), s1, r1, data="0x12"),
    ]
    logs = spark.createDataFrame(rows, CHAIN_LOGS)
    decoded = LOGS.token_transfer_logs(logs)
    assert decoded.count() == 4
    got = {
        r.token: r
        for r in FT.window_features(decoded, keys=["chain", "token"]).collect()
    }
    assert set(got) == {token_a.lower(), token_b}
    a, b = got[token_a.lower()], got[token_b]
    assert (a.tx_count, a.unique_senders, a.unique_receivers, a.active_pairs) == (3, 2, 1, 2)
    assert a.max_tx_in_1sec == 2 and a.min_interarrival == 0.25
    assert abs(a.same_pair_ratio - 2 / 3) < 1e-12 and abs(a.top_sender_share - 2 / 3) < 1e-12
    assert (b.tx_count, b.unique_senders, b.min_interarrival, b.std_interarrival) == (1, 1, 60.0, 0.0)
