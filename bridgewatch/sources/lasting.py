"""Tables that live on from run to run, changed by all of a run or none of it.

A run writes its part of each table into a folder of its own.  Its last act is
one row in the table ``runs``, which names that folder.  Readers open only the
folders of recorded runs, so the changes of a run take effect together, and
what an interrupted run has left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import laid_out, path_exists


class LastingTables:
    """The tables under ``root``, a folder that every executor can reach.

    ``log`` is the schema of what each run reports; its first column names the
    run and orders them.  One run at a time may write.
    """

    def __init__(self, spark: SparkSession, root: str, log: T.StructType):
        self.spark, self.root, self.log = spark, root.rstrip("/"), log
        self._runs: list[Row] | None = None
        self._schema = T.StructType([*log, T.StructField("folder", T.StringType())])

    def runs(self) -> list[Row]:
        """The recorded runs in order: one small row each."""
        if self._runs is None:
            recorded = path_exists(self.spark, f"{self.root}/runs")
            rows = self.spark.read.schema(self._schema).parquet(f"{self.root}/runs").collect() if recorded else []
            self._runs = sorted(rows, key=lambda run: run[0])
        return self._runs

    def report(self) -> DataFrame:
        """What each recorded run reported."""
        return self.spark.createDataFrame(self.runs(), self._schema).drop("folder")

    def new_folder(self) -> str:
        return f"run={uuid.uuid4().hex}"

    def write(self, df: DataFrame, table: str, folder: str, partition_by: Sequence[str] = (), order: Sequence[str] = ()) -> None:
        """Write a run's part of a table, unseen until the run is recorded."""
        if partition_by:
            df = laid_out(df, partition_by, order)
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{table}/{folder}")

    def read(self, table: str, schema: T.StructType, also: str | None = None) -> DataFrame:
        """A table as the recorded runs left it, with the part in the folder
        ``also`` of a run that is still going on."""
        folders = [run["folder"] for run in self.runs()] + ([also] if also else [])
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base)
        return reader.parquet(*[f"{base}/{folder}" for folder in folders]).select(*schema.fieldNames())

    def record(self, folder: str, values: Sequence) -> None:
        """Make the tables in ``folder`` part of the whole.  The row is one
        file, so it is there or not."""
        row = self.spark.createDataFrame([(*values, folder)], self._schema)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
        self._runs = None
