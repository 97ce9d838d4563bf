"""Exact duplicates by content-defined chunk recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import RunStore

# A text is cut after a space that follows two characters of this class: those
# whose code is 4 modulo 8, about one place in a few hundred characters.  Where
# a cut falls depends on the text around it only, so equal passages are cut alike.
_CLASS = r"[$,4<DLT\\dlt|]"
CUT = rf"(?<={_CLASS}{_CLASS} )"

# Runs of ASCII blanks other than a single space, which stays as it is.
BLANK_RUN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_CHUNKED = "doc_id long, text_sha256 string, chunks array<struct<name: long, digest: binary>>"


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for runs of ASCII blanks.

    Each text, with every run of blanks as one space, is cut into chunks at
    places that its content defines.  A chunk is named by a 64-bit hash.  The
    chunk dictionary checks each name against SHA-256 digests; where chunks
    share a name, their digests tell them apart.  Two texts are equal if their
    ordered lists of chunk identifiers are.  Texts are read once and never
    shuffled, only names and digests are.

    Takes columns ``doc_id`` and ``text``.  Returns one row per document:
    ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size`` (rows),
    ``kept`` and ``text_sha256`` (of the text with single spaces, lower-case
    hex).  A null text counts as empty, and all empty texts are equal.  Rows
    equal in id and text come back as one row but count in ``group_size``; a
    null id is kept only where its group has no other.
    """
    store = RunStore(docs.sparkSession, "exact-dedup")
    texts = docs.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), BLANK_RUN, " ").alias("text"))
    chunks = F.transform(F.split("text", CUT), lambda c: F.struct(F.xxhash64(c).alias("name"), F.unhex(F.sha2(c, 256)).alias("digest")))
    store.write(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), chunks.alias("chunks")), "chunked")
    chunked = store.read("chunked", _CHUNKED)

    # Names that stand for several chunks: by chance a handful at any scale.
    dictionary = chunked.select(F.inline("chunks")).distinct()
    store.write(dictionary.groupBy("name").count().where("count > 1").select("name"), "shared-names")
    shared_names = store.read("shared-names", "name long")
    told_apart = (
        chunked.select("text_sha256", F.posexplode("chunks").alias("place", "chunk"))
        .select("text_sha256", "place", "chunk.*")
        .join(shared_names, "name", "left_semi")
        .groupBy("text_sha256").agg(F.sort_array(F.collect_set(F.struct("place", "digest"))).alias("digests"))
    )
    store.write(told_apart, "told-apart")
    told_apart = store.read("told-apart", told_apart.schema)

    recipes = chunked.join(told_apart, "text_sha256", "left").select(
        "doc_id", "text_sha256", F.struct(F.col("chunks.name").alias("names"), "digests").alias("recipe")
    )
    # The groups are read from a file: only then can adaptive execution split
    # a recipe that a large part of all documents share.
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    store.write(groups, "groups")
    groups = store.read("groups", groups.schema)
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    ).distinct()
