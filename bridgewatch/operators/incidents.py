"""Attacks on any watched token, each as one incident however long it lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import WINDOW_SECONDS
from .features import epoch_ms, window_features, window_start_ms
from .model import Detector, score
from .ordered import ordered_rank

TOKEN = ["chain", "address"]


def watched_transfers(settled_logs: DataFrame) -> DataFrame:
    """Settled Transfer logs with lower-case addresses; a token is a chain and
    a contract address on it."""
    return settled_logs.select(
        "chain", F.lower("address").alias("address"), "transaction_hash", "log_index", "ts",
        F.lower("sender").alias("sender"), F.lower("receiver").alias("receiver"),
    )


def attack_windows(transfers: DataFrame, detector: Detector, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Windows of each token that the detector takes for attacks: ``ws`` (start
    in epoch milliseconds), ``tx_count`` and ``confidence``."""
    scored = score(window_features(transfers, keys=TOKEN, window_seconds=window_seconds), detector)
    return scored.where("prediction = 1").select(*TOKEN, F.unix_millis("window_start").alias("ws"), "tx_count", "confidence")


def attack_incidents(
    transfers: DataFrame, attacks: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Longest runs of directly consecutive attack windows of one token.

    Along a run the window number and its rank among the token's attack
    windows grow together, so their difference names the run, also where the
    ranks come from different tasks.  Senders are counted over the whole run
    from per-sender counts; the busiest is chosen as for a single window: of
    equal ones that whose first transfer is latest, then the larger address.
    """
    size = window_seconds * 1000
    ranked = ordered_rank(attacks, TOKEN, ["ws"], "place").withColumn("run", (F.col("ws") / size).cast("long") - F.col("place"))
    runs = ranked.groupBy(*TOKEN, "run").agg(
        F.min("ws").alias("first"), F.count(F.lit(1)).alias("windows"), F.sum("tx_count").alias("transfers"), F.max("confidence").alias("peak_confidence")
    )
    ms = epoch_ms("ts")
    per_sender = (
        transfers.select(*TOKEN, "sender", ms.alias("ms"), "transaction_hash", "log_index", window_start_ms(ms, window_seconds).alias("ws"))
        .groupBy(*TOKEN, "ws", "sender").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("ms", "transaction_hash", "log_index")).alias("first_seen"))
        .join(ranked.select(*TOKEN, "ws", "run"), [*TOKEN, "ws"])
        .groupBy(*TOKEN, "run", "sender").agg(F.sum("n").alias("n"), F.min("first_seen").alias("first_seen"))
    )
    senders = per_sender.groupBy(*TOKEN, "run").agg(
        F.count(F.lit(1)).alias("senders"), F.max(F.struct("n", "first_seen", "sender")).alias("top")
    )
    return runs.join(senders, [*TOKEN, "run"]).select(
        *TOKEN, F.timestamp_millis("first").alias("started_at"), F.timestamp_millis(F.col("first") + F.col("windows") * size).alias("ended_at"),
        "windows", "transfers", "senders", F.col("top.sender").alias("top_sender"), "peak_confidence",
    )
