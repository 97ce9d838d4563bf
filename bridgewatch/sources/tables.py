"""Readers of the named input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES
from ..session import configure


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the named tables under ``data_dir`` with its declared
    schema (and the session settings the jobs rely on, such as UTC)."""
    configure(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


class Tables:
    """The named input tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
