"""Output tables of a run, kept under a folder the run created itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import new_run_dir


class RunStore:
    """Folder of the tables one job run writes.

    The folder is new for every run, so overwriting a table in it only ever
    replaces files this run wrote.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = root or new_run_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by=(), mode: str = "overwrite") -> str:
        path = self.path(name)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def write_replacing_partitions(self, df: DataFrame, name: str, partition_by) -> str:
        """Write ``df`` so that each partition value it holds replaces that
        partition and leaves the others as they are (an idempotent rewrite of
        a batch)."""
        path = self.path(name)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
        return path

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))


def laid_out(df: DataFrame, partition_by, order=()) -> DataFrame:
    """``df`` arranged for a write partitioned by ``partition_by``: each
    partition value goes to its own writer (adaptive execution splits a
    large one over several and packs small ones together), so files are
    few and full; rows are sorted by the partition columns and then
    ``order``, which is the order the partitioned writer needs, so it adds
    no sort of its own and ``order`` holds inside every file."""
    cols = list(partition_by)
    return df.hint("rebalance", *cols).sortWithinPartitions(*cols, *order)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach.
    A path without a scheme is one of the cluster's default file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))
