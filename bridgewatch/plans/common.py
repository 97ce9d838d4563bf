"""Inputs shared by the jobs: the clean transfer table and its parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.ingest import ingest_transfers
from ..schemas import TRANSFERS
from ..session import configure
from ..sources.store import RunStore
from ..sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    """The named tables under ``data_dir``, with the session configured."""
    configure(spark)
    return Tables(spark, data_dir)


def clean_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated, validated transfer table of both feeds."""
    t = tables(spark, data_dir)
    return ingest_transfers(t.pushed_transfers, t.polled_transfers)


def materialized_transfers(spark: SparkSession, data_dir: str, store: RunStore) -> DataFrame:
    """The clean transfer table written once into the run's folder and read
    back, for jobs that use it several times: the deduplication runs once
    and later stages read plain files (which also cuts the lineage)."""
    store.write(clean_transfers(spark, data_dir), "transfers")
    return store.read("transfers", TRANSFERS)
