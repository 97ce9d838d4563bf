"""The daily batch: equal to the full jobs, also after interruptions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from bridgewatch.plans import daily
from bridgewatch.plans.common import tables
from bridgewatch.schemas import TABLES
from bridgewatch.session import new_run_dir
from bridgewatch.sources.lasting import LastingTables


def same(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def interrupted(spark, small_dir):
    """Lasting tables of a batch that was cut short twice, before its record
    and after it, and then started again."""
    folder = new_run_dir(spark, "daily-test")
    patch = pytest.MonkeyPatch()
    record, calls = LastingTables.record, []

    def failing(self, *args):
        calls.append(args)
        if len(calls) == 9:
            record(self, *args)
        if len(calls) in (3, 9):
            raise RuntimeError("executor lost")
        if len(calls) != 9:
            record(self, *args)

    patch.setattr(LastingTables, "record", failing)
    for _ in range(2):
        with pytest.raises(RuntimeError):
            daily.daily_bridge_run(spark, small_dir, folder)
    patch.undo()
    log = daily.daily_bridge_run(spark, small_dir, folder).orderBy("run_day").collect()
    return daily.bridge_tables(spark, folder), log


def test_a_repeated_run_changes_nothing(spark, small_dir, interrupted):
    state, log = interrupted
    assert daily.daily_bridge_run(spark, small_dir, state.root).orderBy("run_day").collect() == log
    assert len(log) == len({r.run_day for r in log})


def test_each_feed_is_read_once_whatever_the_number_of_days(spark):
    """Copies of made-up events land on three days, out of order and repeated."""
    copy = F.struct(F.lit("0xA1").alias("from"), F.lit("0xB2").alias("to"), F.lit("5").alias("value"))
    rows = [(seq, f"2024-01-0{day} 23:59:59.999") for seq, day in ((1, 3), (1, 1), (1, 1), (2, 2), (3, 3), (3, 2), (4, 1))]
    feed = spark.createDataFrame(rows, "seq long, landed string").select(
        F.concat(F.lit("0x"), "seq").alias("transaction_hash"), F.lit("origin").alias("chain"), F.lit(0).cast("long").alias("log_index"),
        F.col("seq").alias("block_number"), F.timestamp_seconds(F.lit(1704067200) + F.col("seq")).alias("ts"),
        F.col("landed").cast("timestamp").alias("landed_at"), copy.alias("return_values"),
    )
    folder = new_run_dir(spark, "daily-feeds")
    feed.write.parquet(f"{folder}/pushed_transfers.parquet")
    feed.where("seq = 9").write.parquet(f"{folder}/polled_transfers.parquet")
    terms = [(kind, i, 1.0, None) for kind in ("mean", "scale") for i in range(14)]
    terms += [("landmark", 0, 1.0, [0.0] * 14)] + [(kind, 0, 1.0, None) for kind in ("intercept", "gamma", "sigmoid_a", "sigmoid_b")]
    spark.createDataFrame(terms, TABLES["model_terms"]).write.parquet(f"{folder}/model_terms.parquet")

    used, whole = [], daily.run_day
    patch = pytest.MonkeyPatch()
    patch.setattr(daily, "run_day", lambda state, pushed, polled, *rest: (used.extend([pushed, polled]), whole(state, pushed, polled, *rest)))
    log = daily.daily_bridge_run(spark, folder).orderBy("run_day").collect()
    patch.undo()
    assert [(r.run_day.day, r.rows_read, r.new_events, r.windows_changed) for r in log] == [(1, 3, 2, 1), (2, 2, 2, 1), (3, 2, 0, 0)]
    opened = [file for frame in used for file in frame.inputFiles()]
    assert opened and not any("_transfers.parquet" in file for file in opened)
