"""Bridge jobs: routing, settlement, recovery, scans and cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import BRIDGE, ZERO
from ..operators import payouts as PO
from ..operators import reconcile as RC
from ..operators import routing as RT
from ..operators import scan as SC
from ..sources.store import RunStore, laid_out
from .common import clean_transfers, materialized_transfers, tables


def route_origin(spark: SparkSession, data_dir: str, bridge: str = BRIDGE) -> DataFrame:
    """Each origin transfer as bridge_back, deposit or other."""
    return RT.route_origin(clean_transfers(spark, data_dir), bridge)


def route_destination(spark: SparkSession, data_dir: str, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Each destination transfer as mint, redeem or other."""
    return RT.route_destination(clean_transfers(spark, data_dir), bridge, zero)


def settle_bridge_transfers(spark: SparkSession, data_dir: str, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Route every clean transfer, write the routed table, expand the
    actions owed and write them; return the actions table."""
    store = RunStore(spark, "settle_bridge_transfers")
    routed = RT.route(clean_transfers(spark, data_dir), bridge, zero)
    routed = laid_out(routed.withColumn("day", F.to_date("ts")), ["chain", "day"], ["block_number"])
    store.write(routed, "routed_transfers", partition_by=["chain", "day"])
    routed_back = store.read("routed_transfers")
    actions = RT.settlement_actions(routed_back, bridge, zero)
    store.write(actions, "actions")
    return store.read("actions").select(*RT.ACTION_COLUMNS)


def settlement_actions(
    spark: SparkSession, data_dir: str, estimates: DataFrame | None = None, bridge: str = BRIDGE, zero: str = ZERO
) -> DataFrame:
    """Actions owed per routed event, with gas limits from optional estimates."""
    routed = RT.route(clean_transfers(spark, data_dir), bridge, zero)
    acts = RT.settlement_actions(routed, bridge, zero)
    return RT.with_gas_limits(acts, estimates).select(
        "source_chain", "transaction_hash", "log_index", "step", "action", "target_chain", "account", "amount", "gas_limit"
    )


def recovery_candidates(spark: SparkSession, data_dir: str, lo=None, hi=None, bridge: str = BRIDGE) -> DataFrame:
    """Origin transfers into the bridge in the block range."""
    return RC.recovery_candidates(clean_transfers(spark, data_dir), bridge, lo, hi)


def recovery_report(spark: SparkSession, data_dir: str, lo=None, hi=None, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Recovery candidates with token amounts and destination balances."""
    t = materialized_transfers(spark, data_dir, RunStore(spark, "recovery_report"))
    return RC.recovery_report(t, bridge, zero, lo, hi)


def missed_mints(spark: SparkSession, data_dir: str, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Deposits over the whole history that no mint settled."""
    return RC.missed_mints(clean_transfers(spark, data_dir), bridge, zero)


def unbacked_payouts(spark: SparkSession, data_dir: str, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Mints and releases that no deposit or redeem backs, such as deposits
    minted twice by a recovery run."""
    return PO.unbacked_payouts(clean_transfers(spark, data_dir), bridge, zero)


def settlement_latency(spark: SparkSession, data_dir: str, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Per day and direction, how long users waited for their tokens."""
    return PO.settlement_latency(clean_transfers(spark, data_dir), bridge, zero)


def bridge_usage(spark: SparkSession, data_dir: str, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """The operator's daily figures: requests, tokens, users and newcomers
    per direction."""
    return PO.bridge_usage(clean_transfers(spark, data_dir), bridge, zero)


def reorg_losses(spark: SparkSession, data_dir: str, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Deposits and redeems erased by a chain reorganisation, and the payouts
    already made for them."""
    t = materialized_transfers(spark, data_dir, RunStore(spark, "reorg_losses"))
    return PO.reorg_losses(t, tables(spark, data_dir).settled_logs, bridge, zero)


def stuck_redemptions(spark: SparkSession, data_dir: str, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Redeems that stopped part-way, written as the table of payouts owed
    for manual review."""
    store = RunStore(spark, "stuck_redemptions")
    t = materialized_transfers(spark, data_dir, store)
    store.write(RC.stuck_redemptions(t, bridge, zero), "payouts_owed")
    return store.read("payouts_owed")


def recover_missed_deposits(
    spark: SparkSession, data_dir: str, lo=None, hi=None, bridge: str = BRIDGE, zero: str = ZERO
) -> DataFrame:
    """Missed deposits in the origin block range, written as the table of
    mints owed."""
    store = RunStore(spark, "recover_missed_deposits")
    t = materialized_transfers(spark, data_dir, store)
    store.write(RC.recover_missed_deposits(t, bridge, zero, lo, hi), "mints_owed")
    return store.read("mints_owed")


def scan_block_range(spark: SparkSession, data_dir: str, chain: str = "origin", lo=None, hi=None) -> DataFrame:
    """Clean transfers of one chain in an inclusive block range."""
    return SC.scan_block_range(clean_transfers(spark, data_dir), chain, lo, hi)


def poll_new_blocks(spark: SparkSession, data_dir: str, store: RunStore | None = None) -> DataFrame:
    """Scan the polled feed past the stored cursors, write the new rows,
    and only then write the advanced cursors.  Returns the new rows."""
    t = tables(spark, data_dir)
    store = store or RunStore(spark, "poll_new_blocks")
    cursors = store.read("cursors") if store.exists("cursors") else t.chain_cursors
    batch = SC.poll_new_blocks(t.polled_transfers, cursors)
    n = 0
    while store.exists(f"batch={n}"):
        n += 1
    store.write(batch, f"batch={n}")
    scanned = store.read(f"batch={n}")
    advanced = SC.next_cursors(cursors, scanned).select("chain", "last_block")
    store.write(advanced, f"cursors_{n}")
    store.write(store.read(f"cursors_{n}"), "cursors")
    return scanned


def next_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cursors after one incremental scan of the polled feed."""
    t = tables(spark, data_dir)
    batch = SC.poll_new_blocks(t.polled_transfers, t.chain_cursors)
    return SC.next_cursors(t.chain_cursors, batch)
