"""The bridge's daily batch: transfers, actions and alerts that live on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..constants import BRIDGE, WINDOW_SECONDS, ZERO
from ..operators import alerts as AL
from ..operators import features as FT
from ..operators import ingest as IG
from ..operators import model as MD
from ..operators import routing as RT
from ..schemas import ALERTS, TRANSFERS
from ..session import new_run_dir
from ..sources.lasting import LastingTables
from ..sources.store import RunStore
from .alerts import detect
from .common import tables

RUN_LOG = T.StructType().add("run_day", "date")
for _name in ("rows_read", "new_events", "new_actions", "windows_changed", "attack_alerts"):
    RUN_LOG = RUN_LOG.add(_name, "long")

_DAY = T.StructField("day", T.DateType())
_STORED_TRANSFERS = T.StructType([*TRANSFERS, _DAY])
_STORED_ALERTS = T.StructType([*ALERTS, T.StructField("run_day", T.DateType())])
_STORED_ACTIONS = (
    T.StructType().add("source_chain", "string").add("transaction_hash", "string").add("log_index", "long").add("ts", "timestamp")
    .add("route", "string").add("step", "integer").add("action", "string").add("target_chain", "string").add("account", "string")
    .add("amount", T.DecimalType(38, 0))
)
_REFUSED = T.StructType().add("chain", "string").add("transaction_hash", "string").add("log_index", "long").add("landed_at", "timestamp")


def bridge_tables(spark: SparkSession, folder: str) -> LastingTables:
    """The lasting tables of the daily batch in ``folder``."""
    return LastingTables(spark, folder, RUN_LOG)


def stored_transfers(state: LastingTables) -> DataFrame:
    """Every event taken in so far, as one ingest of both feeds would give it."""
    return state.read("transfers", _STORED_TRANSFERS).drop("day")


def stored_actions(state: LastingTables) -> DataFrame:
    """Every action owed so far."""
    return state.read("actions", _STORED_ACTIONS)


def stored_alerts(state: LastingTables, also: str | None = None) -> DataFrame:
    """The latest alert of every window."""
    columns = [c for c in AL.ALERT_COLUMNS if c != "alert_ts"]
    latest = F.max_by(F.struct(*columns), "run_day").alias("a")
    return state.read("alerts", _STORED_ALERTS, also).groupBy("alert_ts").agg(latest).select("alert_ts", "a.*")


def daily_bridge_run(spark: SparkSession, data_dir: str, folder: str | None = None, bridge: str = BRIDGE, zero: str = ZERO) -> DataFrame:
    """Run the batch for every UTC day on which something landed and that has
    no recorded run yet, oldest first.  ``folder`` holds the lasting tables;
    by default they begin anew.  Returns what each day's run changed."""
    t = tables(spark, data_dir)
    state = bridge_tables(spark, folder or new_run_dir(spark, "daily-bridge-run"))
    detector = MD.load_detector(t.model_terms)
    done = {run["run_day"] for run in state.runs()}
    landed = t.pushed_transfers.select("landed_at").union(t.polled_transfers.select("landed_at"))
    rows_read = {row["day"]: row["count"] for row in landed.groupBy(F.to_date("landed_at").alias("day")).count().collect()}
    days = [day for day in sorted(rows_read) if day not in done]
    if days:
        work = RunStore(spark, "daily-bridge-run")
        pushed, polled = (
            _by_landing_day(feed, days[0], work, name) for name, feed in (("pushed", t.pushed_transfers), ("polled", t.polled_transfers))
        )
        for day in days:
            on_day = F.col("landing_day") == F.lit(day)
            run_day(state, pushed.where(on_day), polled.where(on_day), rows_read[day], detector, day, bridge, zero)
    return state.report()


def _by_landing_day(feed: DataFrame, first: dt.date, work: RunStore, name: str) -> DataFrame:
    """What landed from the day ``first`` on, in a folder for each day, so that
    a day's run opens no other day's files.  Feeds grow as rows land, so a task
    meets few days and writes few files without an exchange."""
    by_day = feed.where(F.col("landed_at") >= F.lit(first)).withColumn("landing_day", F.to_date("landed_at"))
    work.write(by_day, name, partition_by=["landing_day"])
    return work.read(name, by_day.schema)


def run_day(
    state: LastingTables, pushed: DataFrame, polled: DataFrame, rows_read: int, detector: MD.Detector, day: dt.date,
    bridge: str = BRIDGE, zero: str = ZERO,
) -> None:
    """Take in what landed on one day: ``rows_read`` rows of both feeds.

    New events and the actions they owe are added, and only the windows that
    gained an event are scored again, over all of their events.  Stored events
    are looked up by the days on which the new ones happened, not as a whole.
    """
    folder, work = state.new_folder(), RunStore(state.spark, "daily-bridge-run")
    state.write(IG.quarantine(pushed, polled), "quarantine", folder)

    work.write(IG.ingest_transfers(pushed, polled).withColumn("day", F.to_date("ts")), "arrived")
    arrived = work.read("arrived", _STORED_TRANSFERS)
    known = _of_days(state.read("transfers", _STORED_TRANSFERS), arrived).select(*IG.EVENT_KEY)
    # A copy that was refused may have landed on an earlier day.
    refused = state.read("quarantine", _REFUSED).groupBy(*IG.EVENT_KEY).agg(F.min("landed_at").alias("refused_at"))
    new = (
        arrived.join(known, IG.EVENT_KEY, "left_anti").join(refused, IG.EVENT_KEY, "left")
        .withColumn("first_landed_at", F.least("first_landed_at", "refused_at")).select(*_STORED_TRANSFERS.fieldNames())
    )
    state.write(new, "transfers", folder, ["day"], ["chain", "block_number"])
    new = state.spark.read.schema(_STORED_TRANSFERS).parquet(f"{state.root}/transfers/{folder}")
    state.write(RT.settlement_actions(RT.route(new, bridge, zero), bridge, zero), "actions", folder)

    window = FT.window_start_ms(FT.epoch_ms("ts"), WINDOW_SECONDS).alias("changed")
    changed = FT.origin(new).select(window).distinct()
    events = _of_days(FT.origin(state.read("transfers", _STORED_TRANSFERS, also=folder)), new)
    affected = events.select("*", window).join(changed, "changed", "left_semi").drop("changed", "day")
    state.write(detect(affected, detector).withColumn("run_day", F.lit(day)), "alerts", folder)

    counted = {
        "new_events": new,
        "new_actions": state.spark.read.schema(_STORED_ACTIONS).parquet(f"{state.root}/actions/{folder}"),
        "windows_changed": changed, "attack_alerts": stored_alerts(state, also=folder).where("prediction = 1"),
    }
    counts = None
    for name, rows in counted.items():
        count = rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
        counts = count if counts is None else counts.union(count)
    found = {"rows_read": rows_read} | {row["name"]: row["n"] for row in counts.collect()}
    state.record(folder, [day, *(found[name] for name in RUN_LOG.fieldNames()[1:])])


def _of_days(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Stored events of the days on which ``events`` happened; other days'
    files are not opened.  There are at most as many as days of history."""
    days = [row["day"] for row in events.select("day").distinct().collect()]
    return stored.where(F.col("day").isin(days))
