"""Gapless ranks within keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def with_rank(rows: DataFrame, key: str, spread: Column, order: list[str], name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``key``.

    A key's rows are dealt into ``parts`` by the hash of ``spread``, the parts
    are counted, and rows are only sorted within a part, so one key may hold
    any share of the table.  The order is by part, then by ``order``.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(spread), F.lit(parts)))
    before = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(key, "__part").agg(F.count("*").alias("__n")).select(
        key, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")
    )
    within = F.row_number().over(Window.partitionBy(key, "__part").orderBy(*order))
    return (
        dealt.join(starts, [key, "__part"])
        .withColumn(name, (F.col("__start") + within - 1).cast("long"))
        .drop("__part", "__start")
    )
