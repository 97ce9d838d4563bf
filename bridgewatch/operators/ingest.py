"""Ingest the two landed transfer feeds into one clean transfer table.

The pushed feed (a subscription) and the polled feed (a periodic poller)
deliver overlapping, dirty copies of the same events.  An event is identified
by (chain, transaction_hash, log_index).  Every operator here groups on that
identity, which has only a handful of copies per key, so the shuffles are
evenly spread whatever the traffic looks like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.amounts import base_units

EVENT_KEY = ["chain", "transaction_hash", "log_index"]

TRANSFER_COLUMNS = [
    "chain",
    "transaction_hash",
    "log_index",
    "block_number",
    "ts",
    "first_landed_at",
    "sender",
    "receiver",
    "amount",
]


def normalize_transfers(raw: DataFrame) -> DataFrame:
    """Flatten one feed: lower-case addresses, millisecond event time, typed
    amount (null unless all digits and below 10^38), original amount text."""
    value = F.col("return_values.value")
    return raw.select(
        "chain",
        "transaction_hash",
        "log_index",
        "block_number",
        F.date_trunc("millisecond", "ts").alias("ts"),
        "landed_at",
        F.lower("return_values.from").alias("sender"),
        F.lower("return_values.to").alias("receiver"),
        base_units(value).alias("amount"),
        value.alias("amount_text"),
    )


def invalid_reason(df: DataFrame) -> Column:
    """Why a normalised copy is unusable, or null when it is valid."""
    return (
        F.when(F.col("sender").isNull(), F.lit("missing_sender"))
        .when(F.col("receiver").isNull(), F.lit("missing_receiver"))
        .when(F.col("amount_text").isNull(), F.lit("missing_amount"))
        .when(~F.col("amount_text").rlike(r"^[0-9]+\z"), F.lit("malformed_amount"))
        .when(F.col("amount").isNull(), F.lit("amount_too_large"))
    )


def feed_copies(pushed: DataFrame, polled: DataFrame) -> DataFrame:
    """Both feeds normalised and tagged with their feed name; ``feed_order``
    puts pushed before polled when two copies land at the same time."""
    return normalize_transfers(pushed).withColumn("feed", F.lit("pushed")).withColumn(
        "feed_order", F.lit(0)
    ).unionByName(
        normalize_transfers(polled).withColumn("feed", F.lit("polled")).withColumn("feed_order", F.lit(1))
    )


def merge_feeds(pushed: DataFrame, polled: DataFrame) -> DataFrame:
    """One row per event present in either feed, valid or not, taken from its
    earliest-landed copy (pushed wins a tie), with the number of copies."""
    copies = feed_copies(pushed, polled)
    first = F.min(
        F.struct(
            "landed_at", "feed_order", "feed", "block_number", "ts", "sender", "receiver", "amount"
        )
    ).alias("f")
    return (
        copies.groupBy(*EVENT_KEY)
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(
            *EVENT_KEY,
            "f.block_number",
            "f.ts",
            "f.landed_at",
            "f.feed",
            "f.sender",
            "f.receiver",
            "f.amount",
            "copies",
        )
    )


def dedupe_valid(copies: DataFrame, keep_first_landed: bool = True) -> DataFrame:
    """One row per event with at least one valid copy, from its earliest
    valid copy; ``first_landed_at`` is the earliest landing of any copy."""
    valid = invalid_reason(copies).isNull()
    chosen = F.min(
        F.when(valid, F.struct("landed_at", "block_number", "ts", "sender", "receiver", "amount"))
    ).alias("v")
    aggs = [chosen]
    if keep_first_landed:
        aggs.append(F.min("landed_at").alias("first_landed_at"))
    out = copies.groupBy(*EVENT_KEY).agg(*aggs).where(F.col("v").isNotNull())
    cols = [*EVENT_KEY, "v.block_number", "v.ts"]
    if keep_first_landed:
        cols.append("first_landed_at")
    return out.select(*cols, "v.sender", "v.receiver", "v.amount")


def ingest_transfers(pushed: DataFrame, polled: DataFrame) -> DataFrame:
    """The clean transfer table: one row per event with a valid copy."""
    return dedupe_valid(feed_copies(pushed, polled)).select(*TRANSFER_COLUMNS)


def quarantine(pushed: DataFrame, polled: DataFrame) -> DataFrame:
    """Every invalid copy of either feed, with the reason it was refused."""
    copies = feed_copies(pushed, polled)
    return (
        copies.withColumn("reason", invalid_reason(copies))
        .where(F.col("reason").isNotNull())
        .select("feed", *EVENT_KEY, "block_number", "ts", "landed_at", "sender", "receiver", "amount_text", "reason")
    )


def valid_copies(feed: DataFrame) -> DataFrame:
    """Normalised copies of one feed that pass validation."""
    n = normalize_transfers(feed)
    return n.where(invalid_reason(n).isNull())


def feed_coverage(pushed: DataFrame, polled: DataFrame) -> DataFrame:
    """Per chain and hour (of an event's smallest ts): events seen, seen by
    each feed, and seen by only one of them."""
    ident = ["chain", F.lower("transaction_hash").alias("transaction_hash"), "log_index"]
    seen = pushed.select(*ident, "ts", F.lit(True).alias("in_push"), F.lit(False).alias("in_poll")).unionByName(
        polled.select(*ident, "ts", F.lit(False).alias("in_push"), F.lit(True).alias("in_poll"))
    )
    events = seen.groupBy(*EVENT_KEY).agg(
        F.min("ts").alias("ts"), F.max("in_push").alias("p"), F.max("in_poll").alias("q")
    )
    return events.groupBy("chain", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("p").alias("pushed"),
        F.count_if("q").alias("polled"),
        F.count_if(F.col("p") & ~F.col("q")).alias("push_only"),
        F.count_if(F.col("q") & ~F.col("p")).alias("poll_only"),
    )


def max_before(values: DataFrame, order: str, value: str, bucket: Column) -> DataFrame:
    """For each distinct ``order`` value, the largest ``value`` among rows
    with a strictly smaller ``order`` (null when none).

    A global running maximum would put every row in one task.  Instead the
    maxima of ``bucket`` groups (e.g. minutes) are scanned in one small
    table, and rows are only ordered within their own bucket.
    """
    per_value = values.groupBy(order).agg(F.max(value).alias("_v")).withColumn("_b", bucket)
    per_bucket = per_value.groupBy("_b").agg(F.max("_v").alias("_bv"))
    prior_buckets = per_bucket.select(
        "_b",
        F.max("_bv")
        .over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_bucket"),
    )
    within = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        per_value.withColumn("_within", F.max("_v").over(within))
        .join(prior_buckets, "_b")
        .select(order, F.greatest("_within", "_before_bucket").alias("max_before"))
    )


def late_events(pushed: DataFrame, lateness_seconds: int = 120) -> DataFrame:
    """Events a streaming job with event-time watermark ``lateness`` may
    drop: every copy landed when its ts was behind the watermark, i.e. the
    largest ts among rows landed before it minus the allowed lateness."""
    rows = pushed.select(*EVENT_KEY, "block_number", "ts", "landed_at")
    marks = max_before(rows, "landed_at", "ts", F.date_trunc("minute", "landed_at"))
    late = F.col("ts") < F.col("max_before") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
    judged = rows.join(marks, "landed_at").withColumn("late", F.coalesce(late, F.lit(False)))
    return (
        judged.groupBy(*EVENT_KEY)
        .agg(
            F.bool_and("late").alias("all_late"),
            F.min(F.struct("landed_at", "ts", "block_number")).alias("first"),
        )
        .where("all_late")
        .select(*EVENT_KEY, "first.block_number", "first.ts", "first.landed_at")
    )


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Refused copies per feed, chain, UTC day and reason, with how many
    distinct events they belong to: the data-quality view of the feeds."""
    return quarantined.groupBy("feed", "chain", F.to_date("ts").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("transaction_hash", "log_index").alias("events"),
    )
