"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import census
from .words import BLANKS, Words, slices, words_of

WINDOW = 35
_RESULT = (
    "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string, "
    "removed array<struct<first_word: long, last_word: long>>"
)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """Cut every passage that also occurs elsewhere out of each document.

    A Rabin-Karp hash is taken of every run of ``window`` words (parted by
    ASCII blanks, otherwise unchanged) and counted over the whole corpus.  A
    word goes if any run that covers it starts at two places or more, in the
    same document or not; touching runs merge into one interval.

    Takes columns ``doc_id`` and ``text``; others are ignored.  Returns one
    row per input row: ``n_words``, ``n_removed``, ``kept_text`` (the words
    left, joined by one space; null unless ``keep_text``), ``kept_sha256``
    (lower-case hex) and the ``removed`` intervals (word positions, both ends
    included).  A null or empty text has no words and keeps an empty text;
    texts shorter than the window are never cut; a row that stands twice in
    the table is a repeat like any other.
    """
    blocks = census.deal(docs, F.col("doc_id"), F.col("text"))

    def hashes_of(table: pa.Table) -> np.ndarray:
        parts = [words_of(data, at, BLANKS, False).windows(window)[1] for _, data, at in slices(table["text"])]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64)

    def cut(table: pa.Table, levels: np.ndarray) -> pa.Table:
        if table.num_rows == 0:
            return _rows([], [], [], [], [], [])
        distinct = np.unique(hashes_of(table))
        counts, removed, texts, digests, spans = [], [], [], [], []
        for _, data, offsets in slices(table["text"]):
            words = words_of(data, offsets, BLANKS, False)
            at, hashes = words.windows(window)
            repeated = at[levels[np.searchsorted(distinct, hashes)] > 0]
            gone = _covered(repeated, window, len(words.starts))
            counts.append(words.counts())
            removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]))
            for text in _kept(words, gone):
                digests.append(hashlib.sha256(text).hexdigest())
                texts.append(text.decode() if keep_text else None)
            spans += _intervals(words, gone)
        return _rows(table["id"], np.concatenate(counts), np.concatenate(removed), texts, digests, spans)

    return census.answered(blocks, census.levels(blocks, hashes_of, width=8), cut, _RESULT)


def _rows(ids, counts, removed, texts, digests, spans) -> pa.Table:
    interval = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64())])
    return pa.table({
        "doc_id": ids if isinstance(ids, pa.ChunkedArray) else pa.array(ids, pa.int64()),
        "n_words": pa.array(counts, pa.int64()),
        "n_removed": pa.array(removed, pa.int64()),
        "kept_text": pa.array(texts, pa.string()),
        "kept_sha256": pa.array(digests, pa.string()),
        "removed": pa.array(spans, pa.list_(interval)),
    })


def _covered(starts: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    depth = np.zeros(n_words + 1, np.int32)
    depth[starts] += 1
    depth[starts + window] -= 1
    return np.cumsum(depth[:-1]) > 0


def _kept(words: Words, gone: np.ndarray) -> list[bytes]:
    """The words left of each text, joined by one space."""
    kept = np.flatnonzero(~gone)
    lengths = words.ends[kept] - words.starts[kept] + 1
    ends = np.cumsum(lengths)
    take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[kept] - (ends - lengths), lengths)
    joined = np.concatenate([words.data, [32]]).astype(np.uint8)[take]
    joined[ends - 1] = 32
    edges = np.concatenate([[0], ends])[np.searchsorted(kept, words.first)]
    whole = joined.tobytes()
    return [whole[a : max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:])]


def _intervals(words: Words, gone: np.ndarray) -> list[list[dict]]:
    """Maximal removed runs of each text, as word positions within it."""
    out: list[list[dict]] = [[] for _ in range(words.n_texts)]
    if not gone.any():
        return out
    text = np.repeat(np.arange(words.n_texts), words.counts())
    opens = gone.copy()
    opens[1:] &= ~gone[:-1] | (text[1:] != text[:-1])
    closes = gone.copy()
    closes[:-1] &= ~gone[1:] | (text[1:] != text[:-1])
    for a, b in zip(np.flatnonzero(opens), np.flatnonzero(closes)):
        base = words.first[text[a]]
        out[text[a]].append({"first_word": int(a - base), "last_word": int(b - base)})
    return out
