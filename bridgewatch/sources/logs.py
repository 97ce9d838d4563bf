"""Decoding of raw token contract logs into Transfer and Approval rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..constants import APPROVAL_TOPIC, BRIDGE_TOKENS, TRANSFER_TOPIC
from ..functions.amounts import hex_uint256_text

_WORD = r"^0x[0-9a-fA-F]{64}\z"
_LARGEST_AMOUNT = str(2**256 - 1)


def _classified(logs: DataFrame) -> DataFrame:
    topic0 = F.lower(F.try_element_at("topics", F.lit(1)))
    event = F.when(topic0 == TRANSFER_TOPIC, "Transfer").when(topic0 == APPROVAL_TOPIC, "Approval")
    topics_ok = F.forall("topics", lambda t: t.isNotNull() & t.rlike(_WORD))
    reason = (
        F.when(F.size("topics") != 3, "bad_topic_count")
        .when(~topics_ok, "bad_topic")
        .when(F.col("data").isNull() | ~F.col("data").rlike(_WORD), "bad_data")
    )
    return logs.withColumn("event", event).where(F.col("event").isNotNull()).withColumn("reason", reason)


def decode_logs(logs: DataFrame) -> DataFrame:
    """Transfer and Approval logs with exactly three well-formed topics and a
    one-word data field, decoded: two parties and the amount as decimal text
    of an unsigned 256-bit integer."""
    c = _classified(logs).where(F.col("reason").isNull())
    return c.select(
        "chain", "transaction_hash", "log_index", "block_number", "ts", "event",
        _party(2).alias("party_a"), _party(3).alias("party_b"),
        hex_uint256_text(F.substring("data", 3, 64)).alias("amount_text"),
    )


def _party(i: int):
    """The address held in the low 20 bytes of topic ``i`` (1-based)."""
    return F.concat(F.lit("0x"), F.lower(F.substring(F.element_at("topics", i), 27, 40)))


def token_transfer_logs(logs: DataFrame) -> DataFrame:
    """Decodable Transfer logs as one row per event (chain, transaction
    hash, log index) with the emitting token contract, sender, receiver and
    event time: the traffic of every token the logs cover, not only the
    bridged one.  Repeated rows of an event collapse to one."""
    c = _classified(logs).where(F.col("reason").isNull() & (F.col("event") == "Transfer"))
    first = F.min(
        F.struct(
            "ts", "block_number", F.lower("address").alias("token"),
            _party(2).alias("sender"), _party(3).alias("receiver"),
        )
    ).alias("e")
    return c.groupBy("chain", "transaction_hash", "log_index").agg(first).select(
        "chain", "e.token", "transaction_hash", "log_index", "e.block_number", "e.ts", "e.sender", "e.receiver"
    )


def rejected_logs(logs: DataFrame) -> DataFrame:
    """Transfer and Approval logs that cannot be decoded, with the reason."""
    return _classified(logs).where(F.col("reason").isNotNull()).select(
        "chain", "transaction_hash", "log_index", "block_number", "ts", "event", "topics", "data", "reason"
    )


def reconcile_logs_with_feeds(decoded: DataFrame, transfers: DataFrame) -> DataFrame:
    """Transfer logs that neither feed delivered (log_only), feed events
    with no log (feed_only), and matched pairs that disagree (mismatch)."""
    key = ["chain", "transaction_hash", "log_index"]
    logs = decoded.where(F.col("event") == "Transfer").select(
        "chain", F.lower("transaction_hash").alias("transaction_hash"), "log_index",
        F.col("party_a").alias("l_from"), F.col("party_b").alias("l_to"), F.col("amount_text").alias("l_amount"),
        F.lit(True).alias("in_log"),
    )
    feed = transfers.select(
        "chain", F.lower("transaction_hash").alias("transaction_hash"), "log_index",
        F.col("sender").alias("f_from"), F.col("receiver").alias("f_to"),
        F.col("amount").cast("string").alias("f_amount"), F.lit(True).alias("in_feed"),
    )
    j = logs.join(feed, key, "full_outer")
    differs = (
        ~F.col("l_from").eqNullSafe(F.col("f_from"))
        | ~F.col("l_to").eqNullSafe(F.col("f_to"))
        | ~F.col("l_amount").eqNullSafe(F.col("f_amount"))
    )
    side = (
        F.when(F.col("in_feed").isNull(), "log_only")
        .when(F.col("in_log").isNull(), "feed_only")
        .when(differs, "mismatch")
    )
    return j.select(*key, side.alias("side")).where(F.col("side").isNotNull())


def bridge_token_logs(tokens: Mapping[str, str] = BRIDGE_TOKENS) -> Column:
    """Whether a settled log moves the bridge's own token and states an amount."""
    ours = F.lit(False)
    for chain, address in tokens.items():
        ours = ours | ((F.col("chain") == chain) & (F.lower("address") == address.lower()))
    return ours & F.col("data").rlike(_WORD)


def reconcile_settled_logs(
    settled: DataFrame, pushed: DataFrame, polled: DataFrame, tokens: Mapping[str, str] = BRIDGE_TOKENS
) -> DataFrame:
    """Every delivered copy against the settled logs, over all 256-bit amounts.

    One row per event that no feed delivered (``log_only``), that has no log
    (``feed_only``), or of which a copy names another sender, receiver or
    amount than the log (``mismatch``).  Amounts are decimal text; of several
    copies the smallest is shown.  Copies without a party, or whose amount is no
    256-bit number, are left out.
    """
    key = ["chain", "transaction_hash", "log_index"]
    event = ["chain", F.lower("transaction_hash").alias("transaction_hash"), "log_index"]
    logs = settled.where(bridge_token_logs(tokens)).select(
        *event, F.lower("sender").alias("sender"), F.lower("receiver").alias("receiver"),
        hex_uint256_text(F.substring("data", 3, 64)).alias("log_amount"),
    )
    amount = F.regexp_replace("return_values.value", "^0+(?=.)", "")
    # Of two amounts without leading zeros the longer is the larger.
    digits = F.length(amount)
    largest = F.struct(F.lit(len(_LARGEST_AMOUNT)), F.lit(_LARGEST_AMOUNT))
    copies = pushed.select(*event, "return_values").unionByName(polled.select(*event, "return_values")).where(
        F.col("return_values.from").isNotNull() & F.col("return_values.to").isNotNull()
        & F.col("return_values.value").rlike(r"^[0-9]+\z") & (F.struct(digits, amount) <= largest)
    )
    copy = F.struct(
        digits.alias("digits"), amount.alias("amount"),
        F.lower("return_values.from").alias("sender"), F.lower("return_values.to").alias("receiver"),
    )
    # All copies agree with the log if the first and the last of them in order do.
    delivered = copies.groupBy(*key).agg(F.min(copy).alias("least"), F.max(copy).alias("most"))
    log = F.struct(F.length("log_amount").alias("digits"), F.col("log_amount").alias("amount"), "sender", "receiver")
    agree = (F.col("least") == log) & (F.col("most") == log)
    side = F.when(F.col("least").isNull(), "log_only").when(F.col("log_amount").isNull(), "feed_only").when(~agree, "mismatch")
    return logs.join(delivered, key, "full_outer").withColumn("side", side).where("side IS NOT NULL").select(
        *key, "side", "log_amount", F.col("least.amount").alias("feed_amount")
    )
