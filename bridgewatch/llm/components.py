"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import RunStore


def connected_components(links: DataFrame, store: RunStore, name: str) -> DataFrame:
    """Smallest reachable id of every id that has a link.

    ``links`` has long columns ``a`` and ``b``; repeats, either direction and
    links to itself are fine.  Returns ``id`` and ``component`` (the smallest
    id of the component, itself included).  Alternates the large-star and
    small-star steps: each re-hangs neighbours on a smaller one, until every
    id hangs on its component's smallest.  Each step's links are written to
    ``store``, so no lineage grows and a lost executor costs one step.
    """
    directed = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = _written(links.where("a != b").select(*directed).distinct(), store, f"{name}-0")
    before = None
    for step in range(1, 1000):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(below, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = _written(small.where("a != b").distinct(), store, f"{name}-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ids = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ids.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _written(edges: DataFrame, store: RunStore, name: str) -> DataFrame:
    store.write(edges, name)
    return store.read(name, "a long, b long")
