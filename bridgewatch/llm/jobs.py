"""The corpus jobs over the Parquet tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import RunStore
from . import (
    decontamination,
    exact_dedup,
    jaccard_join,
    lexical_search,
    licences,
    packing,
    personal_data,
    secret_scan,
    sharding,
    substring_dedup,
    toxicity,
    warc,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word n-grams overlap by 85 % or more."""
    return jaccard_join.join_similar(_table(spark, data_dir, "documents"), size=4, percent=85).select(
        "doc_id", "n_shingles", "component_id", "representative", "n_links"
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are, or carry, a known licence text or notice."""
    return licences.scan_licences(_table(spark, data_dir, "documents"), licences.known_licences(spark))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts together.
    ``cut_group`` marks copies too many for one shard."""
    shards = sharding.shard_by_bytes(_table(spark, data_dir, "documents"), shards=24)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "cut_group",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, by windows of 10 words."""
    found = decontamination.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """The severity model of a folder's labelled documents."""
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.fit_severity(_table(spark, data_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    return toxicity.severity(_table(spark, data_dir, "documents"), severity_model(spark, data_dir))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials in every document."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among documents, up to runs of blanks."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere."""
    documents = _table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_passages(documents, keep_text=False).select(
        "doc_id", "n_words", "n_removed", "kept_sha256"
    )


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(), keep_ids=False)
    return packed.drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written as WARC archives and read back from them."""
    store = RunStore(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), store.path("archives"), store)
    records = warc.read_archives(spark, store.path("archives"), store, keep_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_with_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Keys, tokens and passwords in every document.  Give a lasting
    ``ledger`` folder to scan only what is new since the last run."""
    ledger = ledger or RunStore(spark, "secret-ledger").path("ledger")
    found = secret_scan.scan(_table(spark, data_dir, "documents"), ledger)

    def written(findings):
        return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))

    def of_kinds(*kinds):
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    base = F.sha2(written(of_kinds(*secret_scan.BASE_KINDS)), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), written("findings").alias("spans"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
