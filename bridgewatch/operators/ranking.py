"""Exact ranks and running sums over keys that may be very hot, by buckets.

These suit orders that have an evenly spread bucket, such as a hash or a
score.  For rows in time order see ``ordered``.

A window function partitioned by a key puts all of that key's rows into one
task.  The bridge wallet is party to most transfers and a flood sender can
hold a large share of all rows, so these helpers split each key by a
``bucket`` column that is monotone in the ordering (e.g. the second of the
event).  Per-bucket totals give each bucket its offset, and rows are then
ordered only within their own bucket.

The offsets themselves are prefix sums over a key's buckets, and a busy key
has a bucket for nearly every second of its history.  They are therefore
taken in two levels: totals per span of buckets (a day of seconds) are
summed along the key, and bucket totals only within their span, so no
window partition holds more than one span's buckets or one key's spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols`` where nulls match nulls (as in a window
    partition); the right side's copies of ``cols`` are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond).drop(*[f"_r_{c}" for c in cols])


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    value: Column,
    out: str,
    span: int = 86400,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` up to
    and including this row, in (bucket, *order) order.

    ``bucket`` must be a whole number that does not decrease along
    ``order``, so that the ordering by (bucket, *order) equals the ordering
    by ``order``; ``span`` consecutive bucket values share one first-level
    offset (a day when buckets are seconds).  A sum that overflows its type
    is null rather than an error.  Null keys form their own group, as they
    do in a window partition.
    """
    keys = list(keys)
    staged = df.withColumn("_bucket", bucket.cast("long")).withColumn("_value", value)
    totals = (
        staged.groupBy(*keys, "_bucket")
        .agg(F.try_sum("_value").alias("_bucket_total"))
        .withColumn("_span", F.floor(F.col("_bucket") / F.lit(int(span))))
    )
    zero = F.lit(0).cast(totals.schema["_bucket_total"].dataType)
    span_totals = totals.groupBy(*keys, "_span").agg(F.try_sum("_bucket_total").alias("_span_total"))
    earlier_spans = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    span_offsets = span_totals.select(
        *keys, "_span", F.coalesce(F.try_sum("_span_total").over(earlier_spans), zero).alias("_span_offset")
    )
    earlier_in_span = Window.partitionBy(*keys, "_span").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = totals.select(
        *keys, "_span", "_bucket",
        F.coalesce(F.try_sum("_bucket_total").over(earlier_in_span), zero).alias("_in_span"),
    )
    offsets = _null_safe_join(bucket_offsets, span_offsets, [*keys, "_span"]).select(
        *keys, "_bucket", F.try_add("_span_offset", "_in_span").alias("_offset")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = _null_safe_join(staged, offsets, [*keys, "_bucket"])
    return (
        joined.withColumn(out, F.try_add(F.col("_offset"), F.try_sum("_value").over(within)))
        .drop("_bucket", "_value", "_offset")
    )


def row_rank(
    df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column | str], out: str = "rank"
) -> DataFrame:
    """Add ``out``: the 1-based position of the row within its ``keys`` in
    (bucket, *order) order, exactly like ``row_number``."""
    return running_sum(df, keys, bucket, order, F.lit(1).cast("long"), out)
