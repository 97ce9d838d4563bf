"""Tables whose ids should be unique but may not be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import RunStore


def one_row_each(df: DataFrame, key: str, store: RunStore) -> DataFrame:
    """``df`` with one row for each value of ``key``: the smallest by its
    other columns in their order.  Rows without a key all stay.

    Only keys are shuffled to find those that repeat, and only their rows are
    compared; without any, that part of the plan is empty and is not run.
    """
    store.write(df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), f"repeated-{key}")
    repeated = store.read(f"repeated-{key}", df.select(key).schema)
    others = [c for c in df.columns if c != key]
    chosen = (
        df.join(repeated, key, "left_semi").groupBy(key).agg(F.min(F.struct(*others)).alias("chosen"))
        .select(key, "chosen.*").select(*df.columns)
    )
    return df.join(repeated, key, "left_anti").select(*df.columns).unionByName(chosen)
