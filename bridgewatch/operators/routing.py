"""Routing of bridge events and the settlement actions they owe.

Every operator here is a projection or a row-wise expansion: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..constants import APPROVE_GAS_LIMIT, BRIDGE, RELEASE_GAS_FACTOR, ZERO


def origin_route(sender: Column, receiver: Column, bridge: str = BRIDGE) -> Column:
    """bridge_back when the bridge sends, deposit when it receives, else other."""
    b = F.lit(bridge.lower())
    return F.when(sender == b, "bridge_back").when(receiver == b, "deposit").otherwise("other")


def destination_route(sender: Column, receiver: Column, bridge: str = BRIDGE, zero: str = ZERO) -> Column:
    """mint when the zero address sends, redeem when the bridge receives from
    another account, else other (burns, which go to the zero address, are other)."""
    b = F.lit(bridge.lower())
    return (
        F.when(sender == F.lit(zero.lower()), "mint")
        .when((receiver == b) & (sender != b), "redeem")
        .otherwise("other")
    )


def route(transfers: DataFrame, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Add ``route`` to every transfer of either chain."""
    s, r = F.col("sender"), F.col("receiver")
    return transfers.withColumn(
        "route",
        F.when(F.col("chain") == "origin", origin_route(s, r, bridge))
        .when(F.col("chain") == "destination", destination_route(s, r, bridge, zero))
        .otherwise(F.lit("other")),
    )


def route_origin(transfers: DataFrame, bridge: str = BRIDGE) -> DataFrame:
    """Origin transfers with their route."""
    t = transfers.where(F.col("chain") == "origin")
    return t.select(
        "chain", "transaction_hash", "log_index", "sender", "receiver", "amount",
        origin_route(F.col("sender"), F.col("receiver"), bridge).alias("route"),
    )


def route_destination(transfers: DataFrame, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Destination transfers with their route."""
    t = transfers.where(F.col("chain") == "destination")
    return t.select(
        "chain", "transaction_hash", "log_index", "sender", "receiver", "amount",
        destination_route(F.col("sender"), F.col("receiver"), bridge, zero).alias("route"),
    )


def _action(step: int, action: str, target: str, account: Column) -> Column:
    return F.struct(
        F.lit(step).alias("step"),
        F.lit(action).alias("action"),
        F.lit(target).alias("target_chain"),
        account.alias("account"),
    )


ACTION_COLUMNS = [
    "source_chain", "transaction_hash", "log_index", "ts", "route",
    "step", "action", "target_chain", "account", "amount",
]


def settlement_actions(routed: DataFrame, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """One row per action owed by a routed event.

    A deposit not sent by the zero address owes a mint of the same amount to
    its sender on destination.  A redeem owes an approve and a burn by the
    bridge on destination, then a release to its sender on origin.
    """
    b = F.lit(bridge.lower())
    sender = F.col("sender")
    owed = (
        F.when(
            (F.col("route") == "deposit") & (sender != F.lit(zero.lower())),
            F.array(_action(1, "mint", "destination", sender)),
        )
        .when(
            F.col("route") == "redeem",
            F.array(
                _action(1, "approve", "destination", b),
                _action(2, "burn", "destination", b),
                _action(3, "release", "origin", sender),
            ),
        )
    )
    return (
        routed.where(F.col("route").isin("deposit", "redeem"))
        .select(
            F.col("chain").alias("source_chain"), "transaction_hash", "log_index", "ts", "route", "amount",
            F.explode(owed).alias("a"),
        )
        .select(
            "source_chain", "transaction_hash", "log_index", "ts", "route",
            F.col("a.step").cast("int").alias("step"), "a.action", "a.target_chain", "a.account", "amount",
        )
    )


def _padded(estimate: Column) -> Column:
    """ceil(estimate * factor) in exact integer arithmetic; the factor is a
    ratio of small integers, so no floating-point rounding can add a unit."""
    num, den = round(RELEASE_GAS_FACTOR * 10), 10
    scaled = estimate.cast("decimal(38,0)") * F.lit(num)
    return F.ceil(scaled / F.lit(den)).cast("long")


def with_gas_limits(actions: DataFrame, estimates: DataFrame | None = None) -> DataFrame:
    """Add ``gas_limit``: 60000 for an approve, 1.2 times the estimate
    (rounded up) for a release, the estimate itself for a mint or burn, null
    without an estimate.  ``estimates`` has one row per action kind, so it is
    broadcast."""
    if estimates is None:
        est = F.lit(None).cast("long")
        joined = actions
    else:
        joined = actions.join(
            F.broadcast(estimates.select("action", F.col("estimate").cast("long").alias("_estimate"))),
            "action",
            "left",
        )
        est = F.col("_estimate")
    limit = (
        F.when(F.col("action") == "approve", F.lit(APPROVE_GAS_LIMIT).cast("long"))
        .when(F.col("action") == "release", _padded(est))
        .otherwise(est)
    )
    cols = [c for c in actions.columns]
    return joined.select(*cols, limit.alias("gas_limit"))
