"""Ingest jobs over the two landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as IG
from ..schemas import TRANSFERS
from ..sources.store import RunStore, laid_out
from .common import tables


def write_transfers(store: RunStore, transfers: DataFrame, name: str = "transfers") -> DataFrame:
    """Write the clean table partitioned by chain and day, rows sorted by
    block within each file so block-range scans skip row groups, and read it
    back with its declared schema.  A flooded day is split over several
    writers; no sampling pass is needed."""
    out = laid_out(transfers.withColumn("day", F.to_date("ts")), ["chain", "day"], ["block_number"])
    store.write(out, name, partition_by=["chain", "day"])
    return store.read(name).select(*TRANSFERS.fieldNames())


def ingest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, merge and deduplicate both feeds; write the clean transfer
    table and the quarantine of refused copies.  Writing twice into the
    run's folder replaces the first write, so a rerun yields the same
    table."""
    t = tables(spark, data_dir)
    store = RunStore(spark, "ingest_transfers")
    store.write(IG.quarantine(t.pushed_transfers, t.polled_transfers), "quarantine")
    return write_transfers(store, IG.ingest_transfers(t.pushed_transfers, t.polled_transfers))


def normalize_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pushed feed flattened and typed, one row per copy."""
    return IG.normalize_transfers(tables(spark, data_dir).pushed_transfers)


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event seen by either feed, from its earliest copy."""
    t = tables(spark, data_dir)
    return IG.merge_feeds(t.pushed_transfers, t.polled_transfers)


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per chain and hour seen by each feed and by only one."""
    t = tables(spark, data_dir)
    return IG.feed_coverage(t.pushed_transfers, t.polled_transfers)


def late_events(spark: SparkSession, data_dir: str, lateness_seconds: int = 120) -> DataFrame:
    """Pushed events a streaming job may drop as too late."""
    return IG.late_events(tables(spark, data_dir).pushed_transfers, lateness_seconds)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused feed copies per feed, chain, day and reason."""
    t = tables(spark, data_dir)
    return IG.quarantine_summary(IG.quarantine(t.pushed_transfers, t.polled_transfers))
