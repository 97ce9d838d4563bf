"""Requests of bridge users and the payouts that they back.

A payout carries only its receiver and amount.  Within each (user, amount) the
k-th deposit therefore backs the k-th mint and the k-th redeem the k-th
release, whichever came first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import BRIDGE, ZERO
from ..functions.amounts import from_parts, parts
from .features import epoch_ms
from .ordered import ordered_rank, ordered_sums

ORDER = ["ts", "transaction_hash", "log_index"]
PAIR = ["direction", "account", "amount", "place"]
# The promised time from a request to its payout.
PROMISED_SECONDS = 60


def bridge_legs(transfers: DataFrame, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Deposits, redeems, mints and releases of users, with their ``kind``,
    ``direction``, ``account`` (the user) and whether they are a ``request``.
    Transfers between the bridge wallet and the zero address have no user."""
    b, z = F.lit(bridge.lower()), F.lit(zero.lower())
    sender, receiver = F.lower("sender"), F.lower("receiver")
    origin, destination = F.col("chain") == "origin", F.col("chain") == "destination"
    to_bridge = (receiver == b) & ~sender.isin(bridge.lower(), zero.lower())
    to_user = ~receiver.isin(bridge.lower(), zero.lower())
    kind = (
        F.when(origin & to_bridge, "deposit").when(destination & to_bridge, "redeem")
        .when(destination & (sender == z) & to_user, "mint").when(origin & (sender == b) & to_user, "release")
    )
    return transfers.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "chain", *["transaction_hash", "log_index", "ts", "amount", "kind"],
        F.when(F.col("kind").isin("deposit", "mint"), "to_destination").otherwise("to_origin").alias("direction"),
        F.col("kind").isin("deposit", "redeem").alias("request"),
        F.when(F.col("kind").isin("deposit", "redeem"), sender).otherwise(receiver).alias("account"),
    )


def requests_and_payouts(transfers: DataFrame, bridge: str = BRIDGE, zero: str = ZERO) -> tuple[DataFrame, DataFrame]:
    """Both sides, each with its ``place`` among the equal ones of its user.
    A request and a payout that agree in the columns PAIR belong together."""
    ranked = ordered_rank(bridge_legs(transfers, bridge, zero), ["direction", "account", "amount", "request"], ORDER, "place")
    return ranked.where("request").drop("request"), ranked.where("NOT request").drop("request")


def unbacked_payouts(transfers: DataFrame, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Mints and releases that no deposit or redeem backs."""
    requests, payouts = requests_and_payouts(transfers, bridge, zero)
    return payouts.join(requests.select(*PAIR), PAIR, "left_anti").select(
        "chain", "transaction_hash", "log_index", "ts", "kind", "account", "amount"
    )


def settlement_latency(transfers: DataFrame, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Per day and direction, how long users waited for their tokens.

    A wait is the payout's time minus the request's, in whole milliseconds, and
    below zero where the payout came first.  The median and the 95 % point are
    waits that occur.  They are selected exactly from running counts of the
    distinct waits, so no task sorts a day.
    """
    requests, payouts = requests_and_payouts(transfers, bridge, zero)
    paid = payouts.select(*PAIR, epoch_ms("ts").alias("paid_ms"))
    waits = requests.join(paid, PAIR, "left").select(
        F.to_date("ts").alias("day"), "direction", (F.col("paid_ms") - epoch_ms("ts")).alias("wait")
    )
    group = ["day", "direction"]
    counts = waits.groupBy(*group, "wait").agg(F.count(F.lit(1)).alias("n"))
    settled = F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0)
    upto = ordered_sums(counts, group, ["wait"], settled_upto=settled)
    totals = counts.groupBy(*group).agg(
        F.sum("n").alias("requests"), F.sum(settled).alias("settled"),
        F.sum(F.when(F.col("wait") <= PROMISED_SECONDS * 1000, F.col("n")).otherwise(0)).alias("within_60s"),
        F.max("wait").alias("longest"),
    )

    def smallest(percent: int):
        return F.min(F.when(F.col("settled_upto") * 100 >= F.col("settled") * percent, F.col("wait")))

    # One row a day and direction.
    picked = upto.where("wait IS NOT NULL").join(totals, group).groupBy(*group).agg(smallest(50).alias("median"), smallest(95).alias("p95"))
    return totals.join(picked, group, "left").select(
        *group, "requests", "settled", "within_60s", (F.col("median") / 1000).alias("median_wait"),
        (F.col("p95") / 1000).alias("p95_wait"), (F.col("longest") / 1000).alias("max_wait"),
    )


def bridge_usage(transfers: DataFrame, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Per day and direction: requests, tokens asked for, users, and those
    users who asked for nothing on any earlier day.

    Requests are first counted per user and day, so a busy user is a few rows."""
    high, low = parts("amount")
    daily = (
        bridge_legs(transfers, bridge, zero).where("request")
        .groupBy("account", F.to_date("ts").alias("day"), "direction")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(high).alias("high"), F.sum(low).alias("low"))
        .withColumn("new", F.col("day") == F.min("day").over(Window.partitionBy("account")))
    )
    return daily.groupBy("day", "direction").agg(
        F.sum("n").alias("requests"), from_parts(F.sum("high"), F.sum("low")).alias("amount"),
        F.count(F.lit(1)).alias("users"), F.count_if("new").alias("new_users"),
    )


def reorg_losses(transfers: DataFrame, settled_logs: DataFrame, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Deposits and redeems that a chain reorganisation erased, with the payout
    that each had already backed, unless that is erased too.

    An event is erased if its chain has settled at least up to its block
    without a log of it.
    """
    event = ["chain", "transaction_hash", "log_index"]
    logs = settled_logs.select("chain", F.lower("transaction_hash").alias("transaction_hash"), "log_index")
    # One row a chain.
    heads = settled_logs.groupBy("chain").agg(F.max("block_number").alias("head"))
    seen = transfers.withColumn("transaction_hash", F.lower("transaction_hash"))
    erased = (
        seen.join(F.broadcast(heads), "chain").where("block_number <= head").select(*event)
        .join(logs, event, "left_anti")
    )
    requests, payouts = requests_and_payouts(seen, bridge, zero)
    lost = requests.join(erased, event, "left_semi")
    kept = payouts.join(erased, event, "left_anti").select(
        *PAIR, F.col("transaction_hash").alias("payout_hash"), F.col("log_index").alias("payout_log_index"), F.col("ts").alias("payout_ts")
    )
    return lost.join(kept, PAIR, "left").select(*event, "ts", "kind", "account", "amount", "payout_hash", "payout_log_index", "payout_ts")
