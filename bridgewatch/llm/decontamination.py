"""Benchmark questions and answers found inside training documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import NOT_ALPHANUMERIC, in_small_batches

WINDOW = 10
# Text of benchmark items in one automaton; more items take further scans.
AUTOMATON_BYTES = 4 << 20
_NORMAL = bytes.maketrans(
    bytes(range(65, 91)) + bytes(b for b in NOT_ALPHANUMERIC if not 65 <= b <= 90),
    bytes(range(97, 123)) + b" " * (len(NOT_ALPHANUMERIC) - 26),
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOUND = (
    "doc_id long, text_hash long, n_words long, hit_words array<int>, items array<string>, "
    "spans array<struct<start: int, end: int>>"
)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of ``docs`` that repeat ``window`` consecutive words of an item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case.  All windows of all items go into one Aho-Corasick automaton,
    which reads each document once; an item with fewer words, but not none, is
    one window.  ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has
    ``item_id`` and ``text``.

    Returns one row per document: ``n_words``, ``n_hit``, ``n_items``,
    ``items`` (ids as strings, sorted), ``contaminated`` and ``spans`` of the
    original text, in characters, end exclusive.  Null texts have no words;
    rows equal in id and text come back once; an item without an id marks
    words but is not listed.  A benchmark too large for one automaton is dealt
    over several scans, whose hits are put together.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    scans = size // AUTOMATON_BYTES + 1
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = None
    for scan in range(scans):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(scans)) == scan)
        part = in_small_batches(texts).mapInArrow(_scanner(windows_of(items, window)), _FOUND)
        found = part if found is None else found.unionByName(part)

    def together(name: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)

    return found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), together("hit_words"), together("items"), together("spans")
    ).select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), "items",
        (F.size("hit_words") > 0).alias("contaminated"), "spans",
    )


def windows_of(items: DataFrame, window: int) -> dict[str, tuple[int, set[str]]]:
    """Each window of the items, with its number of words and the items' ids."""
    out: dict[str, tuple[int, set[str]]] = defaultdict(lambda: (0, set()))
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = _words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            part = words[at : at + window]
            key = b" %s " % b" ".join(part)
            out[key.decode("latin-1")] = len(part), out[key.decode("latin-1")][1] | ({item_id} - {None})
    return dict(out)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def _scanner(windows: dict[str, tuple[int, set[str]]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for key, value in windows.items():
            automaton.add_word(key, value)
        automaton.make_automaton()
        for batch in batches:
            counts, hits, items, spans = [], [], [], []
            for text in batch["text"]:
                text = text.as_py()
                words = _words(text)
                counts.append(len(words))
                hit, item = _hits(automaton, words) if windows and words else (set(), set())
                hits.append(sorted(hit))
                items.append(sorted(item))
                spans.append(_spans(text, hits[-1]) if hit else [])
            yield pa.record_batch({
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "text_hash": batch["text_hash"],
                "n_words": pa.array(counts, pa.int64()),
                "hit_words": pa.array(hits, pa.list_(pa.int32())),
                "items": pa.array(items, pa.list_(pa.string())),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            })

    return scan


def _hits(automaton, words: list[bytes]) -> tuple[set[int], set[str]]:
    """Positions of the words hit, and the ids of the items found."""
    # One character per byte; each window is bounded by the blanks around it.
    text = f" {b' '.join(words).decode('latin-1')} "
    hit: set[int] = set()
    items: set[str] = set()
    at = blanks = 0
    for end, (length, ids) in automaton.iter(text):
        blanks += text.count(" ", at, end)
        at = end
        hit.update(range(blanks - length, blanks))
        items |= ids
    return hit, items


def _spans(text: str, hit: list[int]) -> list[dict]:
    """Runs of hit words as character offsets of the original text."""
    wanted, out, last = set(hit), [], -2
    for place, word in enumerate(_WORD.finditer(text)):
        if place in wanted:
            if last == place - 1:
                out[-1]["end"] = word.end()
            else:
                out.append({"start": word.start(), "end": word.end()})
            last = place
    return out
