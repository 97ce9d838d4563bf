"""Secrets in every version of every file, scanned once each.

Texts are content-addressed: all paths and versions with one text share one
blob.  A ledger remembers which rules, in which version, have scanned which
blobs and what they found.  A scan reads only blobs that some rule has not
seen, with those rules alone, and joins the findings back to all paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import RunStore, path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern of secrets.  Raise ``version`` when the rule changes, so that
    blobs are scanned with it again.

    Matches are the leftmost ones that do not overlap.  With ``value_length``,
    those whose second group is shorter are dropped afterwards.
    """

    kind: str
    pattern: str
    value_length: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# The first three are general; a run of letters that is too short for one of the
# last two of these has no longer match inside, so the length is in the pattern.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value_length=6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    # Forms that the issuers of keys and tokens have published.
    Rule("private_key", "-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY-----"),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s/:@]{1,256}:[^\s/:@]{1,256}@"),
)
BASE_KINDS = ("assign", "access", "hex")

_LEDGER = "blob binary, rules array<string>, findings array<struct<start: int, rule: string, end: int>>"


def scan(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What ``rules`` find in each text, scanning only what ``ledger`` lacks.

    ``versions`` has ``doc_id``, which names a path and its version, and
    ``text``.  ``ledger`` is a folder, made by the first scan; each scan adds
    one table to it when it is complete, so a scan that is cut short leaves it
    as it was.

    Returns one row per input row: ``doc_id``, ``blob`` (SHA-256 of the text) and
    ``findings``, an array of ``start``, ``kind`` and ``end``, ordered by start and
    then as the rules are.  Offsets count characters, the end is exclusive.
    A null text counts as empty, in which nothing is found.
    """
    spark = versions.sparkSession
    store = RunStore(spark, "secret-scan")
    text = F.coalesce("text", F.lit(""))
    addressed = versions.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"), F.xxhash64("doc_id").alias("copy"))
    store.write(addressed.drop("text"), "paths")
    paths = store.read("paths", addressed.drop("text").schema)

    blobs = paths.groupBy("blob").agg(F.min("copy").alias("copy"))
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    if path_exists(spark, ledger):
        done = _ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        blobs = blobs.join(done, "blob", "left").withColumn("rules", F.array_except(keys, F.coalesce("done", F.array().cast("array<string>"))))
    else:
        blobs = blobs.withColumn("rules", keys)
    unseen = blobs.where(F.size("rules") > 0).select("blob", "copy", "rules")
    store.write(unseen, "unseen")
    unseen = store.read("unseen", unseen.schema)

    # One copy stands for each blob.  Its number is part of the join key, so
    # the copies of a common text are spread over all tasks.
    texts = (
        addressed.drop("doc_id").join(unseen, ["blob", "copy"])
        .groupBy("blob", "copy").agg(F.first("rules").alias("rules"), F.first("text").alias("text"))
    )
    findings = _matches(texts, rules).groupBy("blob").agg(F.collect_list(F.struct("start", "rule", "end")).alias("findings"))
    store.write(findings, "found")
    found = store.read("found", findings.schema)
    none = F.array().cast(found.schema["findings"].dataType)
    entries = unseen.join(found, "blob", "left").select("blob", "rules", F.coalesce("findings", none).alias("findings"))
    entries.write.mode("append").parquet(ledger)
    return _joined_back(paths, _ledger(spark, ledger), rules)


def _ledger(spark, ledger: str) -> DataFrame:
    return spark.read.schema(_LEDGER).parquet(ledger)


def _matches(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every finding: ``blob``, ``rule``, ``start`` and ``end``."""
    pieces = texts.select("blob", F.posexplode(F.concat(*[_pieces(rule) for rule in rules])).alias("place", "piece")).select("blob", "place", "piece.*")
    # What stands before a match and the match itself, summed up, give its end.
    so_far = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (
        pieces.withColumn("end", F.sum(F.col("before") + F.col("size")).over(so_far).cast("int"))
        .where("counts").select("blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end")
    )


def _pieces(rule: Rule) -> Column:
    """Each match of a rule as the length of the text before it, back to the
    last match, and its own length."""
    pattern = F.lit(rule.pattern)

    def piece(before: Column, match: Column) -> Column:
        counts = F.length(F.regexp_extract(match, rule.pattern, 2)) >= rule.value_length if rule.value_length else F.lit(True)
        return F.struct(
            F.lit(rule.key).alias("rule"), F.length(before).alias("before"), F.length(match).alias("size"), (match.isNotNull() & counts).alias("counts")
        )

    cut = F.zip_with(F.split("text", rule.pattern), F.regexp_extract_all("text", pattern, F.lit(0)), piece)
    empty = F.array().cast("array<struct<rule: string, before: int, size: int, counts: boolean>>")
    return F.when(F.array_contains("rules", rule.key) & F.col("text").rlike(rule.pattern), cut).otherwise(empty)


def _joined_back(paths: DataFrame, ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rank = F.create_map(*[F.lit(v) for i, rule in enumerate(rules) for v in (rule.key, i)])
    kind = F.create_map(*[F.lit(v) for rule in rules for v in (rule.key, rule.kind)])
    current = (
        ledger.where(F.size("findings") > 0).select("blob", F.inline("findings")).where(F.col("rule").isin(*[rule.key for rule in rules]))
        .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("start", rank[F.col("rule")].alias("rank"), kind[F.col("rule")].alias("kind"), "end"))).alias("findings"))
        .select("blob", F.transform("findings", lambda f: F.struct(f["start"].alias("start"), f["kind"].alias("kind"), f["end"].alias("end"))).alias("findings"))
    )
    none = F.array().cast(current.schema["findings"].dataType)
    return paths.join(current, "blob", "left").select("doc_id", F.lower(F.hex("blob")).alias("blob"), F.coalesce("findings", none).alias("findings"))
