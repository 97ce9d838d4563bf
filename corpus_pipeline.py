"""Training corpus from raw documents: each stage works on what the one before kept.

    run(spark, data_dir) -> packed training sequences

reads ``documents``, ``labels`` and ``benchmark`` of ``data_dir``.  A stage is
a function (spark, docs, data_dir) -> DataFrame; what it returns is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgewatch.llm import decontamination, exact_dedup, jaccard_join, jobs, packing, toxicity
from bridgewatch.llm.repeats import one_row_each
from bridgewatch.sources.store import RunStore


def _without(docs: DataFrame, judged: DataFrame, kept: str, name: str) -> DataFrame:
    """``docs`` without the ids for which no row of ``judged`` meets ``kept``.

    The ids to leave out are written first.  They are few, so Spark usually
    sends them to the documents and moves no text.  Rows without an id stay.
    """
    store = RunStore(docs.sparkSession, name)
    dropped = judged.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.bool_or(F.expr(kept)).alias("kept")).where("NOT kept")
    store.write(dropped.select("doc_id"), "dropped")
    return docs.join(store.read("dropped", docs.select("doc_id").schema), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out rows that are more likely toxic than not, each by its own text."""
    return toxicity.without_toxic(docs, jobs.severity_model(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts.

    Of rows that share an id, one stays: the smallest by the other columns.
    Rows without an id cannot be told apart and all stay.
    """
    docs = one_row_each(docs, "doc_id", RunStore(spark, "unique-ids"))
    return _without(docs, exact_dedup.exact_duplicates(docs), "kept", "exact-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word n-grams overlap by 80 % or more.
    Rows without an id stay."""
    groups = jaccard_join.join_similar(docs, size=5, percent=80, count_links=False)
    return _without(docs, groups, "doc_id = component_id", "near-copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that repeat ten words in a row of a benchmark item.
    Rows without an id stay, and so do all rows of an id if one of them is clean."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_benchmark_items(docs, benchmark), "NOT contaminated", "contaminated")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents left, placed in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    store = RunStore(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        store.write(stage(spark, docs, data_dir), name)
        docs = store.read(name)
    return docs
