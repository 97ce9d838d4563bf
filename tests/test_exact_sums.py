"""Sums of amounts whose way, but not whose end, exceeds 38 digits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Window

from bridgewatch.functions.amounts import exact_sum

BIG = 6 * 10**37


def test_sums_are_null_only_if_they_do_not_fit(spark):
    cases = {
        1: [BIG, BIG, -BIG], 2: [BIG, BIG], 3: [-(10**38 - 1)], 4: [10**38 - 1], 5: [-5, 3], 6: [None], 7: [-BIG, -BIG, BIG, 7],
        8: [10**19, -1], 9: [-(10**19), 1, None],
    }
    rows = [(k, i, None if v is None else Decimal(v)) for k, vs in cases.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k int, i int, v decimal(38,0)")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    for k, vs in cases.items():
        known = [v for v in vs if v is not None]
        fits = known and abs(sum(known)) < 10**38
        assert got[k] == (Decimal(sum(known)) if fits else None), k
    order = Window.partitionBy("k").orderBy("i")
    running = [r["s"] for r in df.where("k = 1").select("i", exact_sum("v", order).alias("s")).orderBy("i").collect()]
    assert running == [Decimal(BIG), None, Decimal(BIG)]
