"""Ledger jobs: balances, supply, allowances, calls, requests, amounts and
the raw contract logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..constants import BRIDGE, ZERO
from ..functions.amounts import parse_tokens, tokens, tokens_text
from ..operators import ledger as LG
from ..sources import logs as LOGS
from ..sources.store import RunStore
from .common import clean_transfers, tables


def balances(spark: SparkSession, data_dir: str, zero: str = ZERO) -> DataFrame:
    """Balance per chain and account."""
    return LG.balances(clean_transfers(spark, data_dir), zero)


def total_supply(spark: SparkSession, data_dir: str, zero: str = ZERO) -> DataFrame:
    """Minted, burned and supply per chain."""
    return LG.total_supply(clean_transfers(spark, data_dir), zero)


def running_balances(spark: SparkSession, data_dir: str, zero: str = ZERO) -> DataFrame:
    """Balance after every transfer leg, with overdrafts flagged."""
    return LG.running_balances(clean_transfers(spark, data_dir), zero)


def allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowance after every allowance call, with overspends flagged."""
    return LG.allowances(tables(spark, data_dir).token_calls)


def unauthorized_calls(spark: SparkSession, data_dir: str, bridge: str = BRIDGE) -> DataFrame:
    """Destination mint and burnFrom calls not made by the bridge."""
    return LG.unauthorized_calls(tables(spark, data_dir).token_calls, bridge)


def validate_requests(
    spark: SparkSession, data_dir: str, bridge: str = BRIDGE, expected_chain: str = "destination"
) -> DataFrame:
    """Give each send request a status; write accepted and refused requests
    as two tables."""
    t = tables(spark, data_dir)
    judged = LG.validate_requests(t.send_requests, LG.balances(clean_transfers(spark, data_dir)), bridge, expected_chain)
    store = RunStore(spark, "validate_requests")
    store.write(judged, "judged")
    out = store.read("judged")
    store.write(out.where("status = 'ok'"), "accepted")
    store.write(out.where("status <> 'ok'"), "refused")
    return out


def bridge_supply_check(spark: SparkSession, data_dir: str, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Per day, tokens locked on origin against destination supply."""
    return LG.bridge_supply_check(clean_transfers(spark, data_dir), bridge, zero)


def to_token_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transfer amounts in tokens, exactly."""
    t = clean_transfers(spark, data_dir)
    return t.select(
        "chain", "transaction_hash", "log_index", "amount",
        tokens("amount").alias("tokens"), tokens_text("amount").alias("tokens_text"),
    )


def to_base_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request amounts parsed into base units, with refusal reasons."""
    r = tables(spark, data_dir).send_requests
    amount, reason = parse_tokens("amount_text")
    return r.select("request_id", "amount_text", amount.alias("amount"), reason.alias("reason"))


def decode_contract_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Transfer and Approval logs; refused logs go to a side table."""
    logs = tables(spark, data_dir).chain_logs
    store = RunStore(spark, "decode_contract_logs")
    store.write(LOGS.rejected_logs(logs), "rejected_logs")
    return LOGS.decode_logs(logs)


def reconcile_logs_with_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer logs and feed events that do not match each other."""
    t = tables(spark, data_dir)
    return LOGS.reconcile_logs_with_feeds(LOGS.decode_logs(t.chain_logs), clean_transfers(spark, data_dir))


def reconcile_settled_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered transfer against the settled logs of the bridge's
    tokens, over all 256-bit amounts."""
    t = tables(spark, data_dir)
    return LOGS.reconcile_settled_logs(t.settled_logs, t.pushed_transfers, t.polled_transfers)
