"""Streaming jobs on tiny landed feeds the test writes itself.

Hashes and addresses are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from bridgewatch.schemas import FEED
from bridgewatch.session import STREAMING_DEFAULTS, configure_streaming

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
A, B = "0x" + "1" * 40, "0x" + "b" * 40


def copy(n, ts_s, landed_s, chain="origin", value="5", sender=A):
    return ("0x" + str(n).zfill(64), chain, 0, n, T0 + dt.timedelta(seconds=ts_s),
            T0 + dt.timedelta(seconds=landed_s), (sender, B, value))


def land(spark, folder, rows):
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(folder)


def test_streaming_defaults_keep_a_chosen_state_store(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        configure_streaming(spark)
        assert spark.conf.get(key) == STREAMING_DEFAULTS[key]
        spark.conf.set(key, "org.example.ChosenProvider")
        configure_streaming(spark)
        assert spark.conf.get(key) == "org.example.ChosenProvider"
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
