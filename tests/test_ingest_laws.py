"""Laws of the clean transfer table."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bridgewatch.operators import ingest as IG
from bridgewatch.plans.common import clean_transfers
from bridgewatch.plans.ingest import write_transfers
from bridgewatch.sources.store import RunStore
from bridgewatch.sources.tables import read_table

KEY = ["chain", "transaction_hash", "log_index"]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_extra_copies_change_only_first_landing(spark, small_dir):
    pushed = read_table(spark, small_dir, "pushed_transfers")
    polled = read_table(spark, small_dir, "polled_transfers")
    base = IG.ingest_transfers(pushed, polled)
    rv = F.col("return_values")
    # Redelivered copies: later, with addresses in upper case, and invalid ones
    # (no amount) landing earlier than any real copy.
    later = pushed.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 HOUR")).withColumn(
        "return_values",
        F.struct(F.upper(rv["from"]).alias("from"), F.upper(rv["to"]).alias("to"), rv["value"].alias("value")),
    )
    broken = polled.withColumn("landed_at", F.col("landed_at") - F.expr("INTERVAL 1 DAY")).withColumn(
        "return_values", F.struct(rv["from"].alias("from"), rv["to"].alias("to"), F.lit(None).cast("string").alias("value"))
    )
    grown = IG.ingest_transfers(pushed.unionByName(later), polled.unionByName(broken))
    assert same(base.drop("first_landed_at"), grown.drop("first_landed_at"))
    moved = grown.join(base.select(*KEY, F.col("first_landed_at").alias("before")), KEY)
    assert moved.where(F.col("first_landed_at") > F.col("before")).count() == 0


def test_row_order_and_partitioning_do_not_matter(spark, small_dir):
    pushed = read_table(spark, small_dir, "pushed_transfers")
    polled = read_table(spark, small_dir, "polled_transfers")
    a = IG.ingest_transfers(pushed, polled)
    b = IG.ingest_transfers(pushed.repartition(7).orderBy(F.rand(3)), polled.repartition(3))
    assert same(a, b)


def test_clean_table_files_are_in_block_order(spark, sf_dir):
    store = RunStore(spark, "layout_check")
    back = write_transfers(store, clean_transfers(spark, sf_dir))
    files = glob.glob(store.path("transfers").replace("file:", "", 1) + "/chain=*/day=*/*.parquet")
    assert files
    for f in files:
        blocks = pq.read_table(f, columns=["block_number"]).column(0).to_pylist()
        assert blocks == sorted(blocks), f
    assert back.count() == clean_transfers(spark, sf_dir).count()
