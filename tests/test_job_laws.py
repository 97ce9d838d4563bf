"""Laws of the jobs that write: reruns, repairs, cursors and round trips."""

from __future__ import annotations

from pyspark.sql import functions as F
from bridgewatch.plans import bridge, detector, ingest
from bridgewatch.sources.store import RunStore


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_rerun_is_identical(spark, small_dir):
    assert same(ingest.ingest_transfers(spark, small_dir), ingest.ingest_transfers(spark, small_dir))


def test_poll_twice_returns_nothing_new(spark, small_dir):
    store = RunStore(spark, "poll_test")
    first = bridge.poll_new_blocks(spark, small_dir, store)
    assert first.count() > 0
    second = bridge.poll_new_blocks(spark, small_dir, store)
    assert second.count() == 0
    cursors = {r.chain: r.last_block for r in store.read("cursors").collect()}
    heads = {r.chain: r.m for r in first.groupBy("chain").agg(F.max("block_number").alias("m")).collect()}
    for chain, head in heads.items():
        assert cursors[chain] == head


def test_training_csv_round_trip(spark, small_dir):
    back = detector.training_csv_roundtrip(spark, small_dir)
    original = detector._labelled(spark, small_dir)
    assert same(back, original)


def test_model_round_trip(spark, small_dir):
    back = detector.model_roundtrip(spark, small_dir)
    direct = detector.score_windows(spark, small_dir).select("row_id", "margin", "p_attack")
    assert same(back, direct)
