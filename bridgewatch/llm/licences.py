"""Licence texts and notices in documents, by digests of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .licence_texts import known

# Spellings and phrases that the public matching guidelines treat as equal,
# lower case, with the form to use.
EQUIVALENT = [
    ("licence", "license"), ("sub-license", "sublicense"),
    ("isation", "ization"), ("organis", "organiz"), ("authoris", "authoriz"), ("recognis", "recogniz"),
    ("favour", "favor"), ("judgement", "judgment"), ("acknowledgement", "acknowledgment"),
    ("whilst", "while"), ("non-infringement", "noninfringement"), ("https:", "http:"),
]
# What may follow "copyright" where the line goes on with a licence's wording.
_WORDING = (
    "notices?|holders?|owners?|laws?|licenses?|licences?|and|or|on|in|to|the|is|interests?|treaty|disclaimers?"
    "|status|statements?|lines?|holdership|protection|resulting|doctrines|rights?|information|ownership|for|of|patents?|trademarks?|if|as|are|may|that|this|with|permissions?"
)
# A line that only says who holds the copyright: a year, a sign or a name follows.
_HOLDER = (
    r"(?m)^[^a-z\n]{0,9}(?:(?:copyright|copr\.)(?:[^a-z0-9\n]*[0-9]|[^a-z0-9\n]*\(c\)|[^a-z0-9\n]*[<{\[]|[^a-z0-9\n]+(?!(?:"
    + _WORDING
    + r")\b)[a-z])|\(c\)[^a-z0-9\n]*(?:copyright|[0-9]{4}|[<{\[])|©|all rights reserved[^a-z0-9\n]*$)[^\n]*$"
)
# A line or text that only places a work under a licence: what stands before the
# licence's name, and what may follow it.
_PLACED = (
    r"^ ?(?:(?:(?:this|the|all|our|it|unless|except)(?: [a-z0-9]+){0,12} (?:is|are) )?(?:dual )?(?:made )?"
    r"(?:licensed|released|distributed|available|published|provided|shared) (?:under|on) (?:the )?(?:terms (?:and conditions )?of )?"
    r"(?:the |an? )?|spdx license identifier |license )([a-z0-9][^\n]{0,120}?)"
    r"(?: the license| (?:for details |please )?see [^\n]{0,80})? ?$"
)
# Phrases that may go across lines.  Where texts name a holder in their wording,
# any name counts as the same.
_NAMED = [
    ("copyright owner", "copyright holder"), ("per cent", "percent"),
    (r"neither the names? of .{1,120}? may be used", "neither the name of the holder may be used"),
    (r"this software is provided by .{1,120}? as is and any", "this software is provided by the holder as is and any"),
    (r"the software is provided as is and .{1,120}? disclaims? all", "the software is provided as is and the holder disclaims all"),
    (r"in no event shall .{1,120}? be liable for any", "in no event shall the holder be liable for any"),
]
# Everything but letters, digits and line ends; beyond ASCII, the usual marks.
_PUNCTUATION = "\t\v\f\r!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\xa0«»‘’“”–—…"


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts that the package knows: ``license_id`` and ``text``."""
    return spark.createDataFrame(known(), "license_id string, text string")


def canonical(text: Column) -> Column:
    """``text`` in lower case, without copyright lines, in one spelling, with
    each run of blanks and punctuation as one space; line ends stay."""
    lowered = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _HOLDER, "")
    for variant, form in EQUIVALENT:
        lowered = F.replace(lowered, F.lit(variant), F.lit(form))
    return _single_spaced(F.translate(lowered, _PUNCTUATION, " " * len(_PUNCTUATION)))


def _single_spaced(text: Column) -> Column:
    # Single spaces, by far the most, do not match and so cost nothing.
    return F.regexp_replace(text, "  +", " ")


def _digest(canonical_text: Column) -> Column:
    text = F.trim(_single_spaced(F.translate(canonical_text, "\n", " ")))
    for wording, form in _NAMED:
        text = F.regexp_replace(text, wording, form)
    return _line_digest(text)


def _line_digest(line: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(line, _PLACED, "under $1")), 256)


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Which documents are a known licence text, or have a line that is one.

    Texts are compared as a whole: the digest of a document's canonical form,
    and of that of each of its lines, is joined with the digests of ``known``
    (``license_id``, ``text``).  Any holder's name counts as the same, and so
    does any usual way to say that a work is under a licence.  A notice whose
    licence is named across two lines is not found.

    Takes ``doc_id`` and ``text``.  Returns one row per document: ``doc_id``,
    ``text_digest``, ``license_id`` (of the entire text, the first by name if
    several share it, else null) and ``notices`` (sorted ids of lines that are
    a known text).  Null texts and texts without letters or digits match
    nothing; rows equal in id and text come back once.
    """
    digests = known.select("license_id", _digest(canonical(F.col("text"))).alias("digest"))
    digests = digests.where(F.col("digest") != F.sha2(F.lit(""), 256)).groupBy("digest").agg(F.min("license_id").alias("license_id"))
    # The function's argument holds the canonical form, so it is made once.
    units = F.transform(
        F.array(canonical(F.col("text"))),
        lambda form: F.struct(_digest(form).alias("text_digest"), F.split(form, "\n").alias("lines")),
    )
    whole = docs.select("doc_id", F.inline(units)).select("doc_id", "text_digest", F.explode("lines").alias("line"))
    line = _line_digest(F.col("line")).alias("digest")
    lines = whole.select("doc_id", "text_digest", line).join(digests, "digest", "left")
    return (
        lines.groupBy("doc_id", "text_digest").agg(F.array_sort(F.collect_set("license_id")).alias("notices"))
        .join(digests.withColumnRenamed("digest", "text_digest"), "text_digest", "left")
        .select("doc_id", "text_digest", "license_id", "notices")
    )
