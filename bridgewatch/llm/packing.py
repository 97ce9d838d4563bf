"""Training sequences of a fixed length, packed from tokenised documents."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import RunStore
from .words import BLANKS, SLICE_BYTES, in_small_batches, slices, words_of

WINDOW = 4096
END_OF_TEXT = 1
# Distinct words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
# Marks at which the tokenizer parts words anyway.  Those that special tokens
# are written with are left out, so that they stay whole.
MARKS = b"!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, task int, nth long"


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    window: int = WINDOW,
    max_pieces: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6),
    keep_ids: bool = True,
) -> DataFrame:
    """Pack documents into as few sequences of at most ``window`` tokens as it can.

    ``tokenizer`` is the content of a tokenizer file of the ``tokenizers``
    library that ignores case and blanks and parts letters from punctuation.  Each document is its tokens
    and then id 1; only a document longer than ``window`` is cut, and only its
    last piece may be short.  A sequence has three capacities: tokens, pieces
    (``max_pieces``) and attention cost (``max_attention``, the sum of squared
    lengths).  Sequences are filled by vector best fit: the choice that leaves
    the least weighted norm of the three residual capacities, under each.

    Takes ``doc_id`` and ``text``.  Returns one row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as unsigned
    little-endian 32-bit numbers), ``sequence_id``, ``offset`` and ``ids``
    (null unless ``keep_ids``).  A null or empty text is id 1 alone.

    Pieces of one length are alike, so the fit is computed on the table of
    lengths, at most ``window`` rows at any corpus size, and each piece finds
    its place by its rank among the pieces of its length.  That rank is the
    piece's number within the task that cut it, after those of earlier tasks,
    so the ids need not be sorted.
    """
    store = RunStore(docs.sparkSession, "packing")
    store.write(in_small_batches(docs.select("doc_id", "text")).mapInArrow(_tokenise(tokenizer, window, keep_ids), _PIECES), "pieces")
    pieces = store.read("pieces", _PIECES)
    store.write(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), "counts")
    counts = store.read("counts")
    # At most ``window`` rows.
    lengths = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = fill_sequences(lengths, window, max_pieces or window, max_attention or window * window, weights)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    store.write(counts.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")), "ranks")
    ranked = pieces.join(store.read("ranks"), ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    place = F.pandas_udf(_place(places), "sequence_id long, offset long")
    # Only length and rank go through Python; the ids stay where they are.
    return ranked.withColumn("at", place("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset", "ids"
    )


def fill_sequences(
    lengths: dict[int, int], window: int, max_pieces: int, max_attention: int, weights: tuple[float, float, float]
) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first rank, number
    of equal sequences, first sequence, offset of the first piece).

    A sequence begins with the longest piece left and takes, again and again,
    the piece, or the two pieces, that leave the least residual norm.  It is
    then repeated for as long as pieces of those lengths last, so each round
    uses up a length.
    """
    left = np.zeros(window + 1, np.int64)
    for length, count in lengths.items():
        left[length] = count
    used, sequence, rows = np.zeros(window + 1, np.int64), 0, []
    size = np.arange(window + 1)
    token_weight, piece_weight, attention_weight = np.array(weights) / (window, max_pieces, float(max_attention))

    def norm(tokens, pieces, attention):
        return (token_weight * tokens) ** 2 + (piece_weight * pieces) ** 2 + (attention_weight * attention) ** 2

    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        chosen = [longest]
        free = left.copy()
        free[longest] -= 1
        tokens, pieces, attention = window - longest, max_pieces - 1, max_attention - longest**2
        while tokens > 0 and pieces > 0:
            fits = (free[: tokens + 1] > 0) & (size[: tokens + 1] ** 2 <= attention)
            one = np.flatnonzero(fits)
            if not len(one):
                break
            best = int(one[np.argmin(norm(tokens - one, pieces - 1, attention - one**2))])
            take = [best]
            if best < tokens and pieces > 1:
                # Two pieces that fill the rest to the last token.
                other = tokens - one
                exact = fits[other] & ((one != other) | (free[one] > 1)) & (one**2 + other**2 <= attention)
                if exact.any():
                    longer = int(one[exact][-1])
                    take = [longer, tokens - longer]
            for length in take:
                free[length] -= 1
                tokens, pieces, attention = tokens - length, pieces - 1, attention - length**2
            chosen += take
        kinds, counts = np.unique(chosen, return_counts=True)
        repeats = int((left[kinds] // counts).min())
        offset = 0
        for length in chosen:
            rows.append((length, used[length], repeats, sequence, offset))
            used[length] += repeats
            left[length] -= repeats
            offset += length
        sequence += repeats
    return np.array(rows, np.int64).reshape(-1, 5)


def _place(places: np.ndarray):
    """Sequence and offset of pieces, given by length and rank within it."""
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    # Length and rank as one number, in the order of the places.
    span = int(places[:, 1].max() + 1) if len(places) else 1

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = length.to_numpy() * span + np.minimum(rank.to_numpy(), span - 1)
        row = places[np.searchsorted(places[:, 0] * span + places[:, 1], wanted, "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + rank.to_numpy() - row[:, 1], "offset": row[:, 4]})

    return place


class WordTokens:
    """Token ids of words, remembered by their hash."""

    def __init__(self, tokenizer: bytes):
        # Spark runs a task a core; threads of its own would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer.decode())
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        # Hashes in order, each with the number of its word; ids by number.
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids = np.zeros(1 << 20, np.int32)
        self._starts = np.zeros(REMEMBERED_WORDS + 1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each has.

        Words of letters only go through the tokenizer together, since each
        ends with a token that ends a word; the others go alone.
        """
        plain = [k for k, text in enumerate(texts) if text.isalpha()]
        together = self._tokenizer.encode_batch_fast(
            [" ".join(texts[k] for k in plain[at : at + 64]) for at in range(0, len(plain), 64)], add_special_tokens=False
        )
        joined = np.fromiter(chain.from_iterable(e.ids for e in together), np.int32)
        ends = np.flatnonzero(self._ends_word[joined]) + 1
        if len(ends) != len(plain):
            plain, joined, ends = [], joined[:0], ends[:0]
        counts = np.zeros(len(texts), np.int64)
        counts[plain] = np.diff(ends, prepend=0)
        alone = np.setdiff1d(np.arange(len(texts)), plain)
        each = [e.ids for e in self._tokenizer.encode_batch_fast([texts[k] for k in alone], add_special_tokens=False)]
        counts[alone] = [len(ids) for ids in each]
        is_plain = np.zeros(len(texts), bool)
        is_plain[plain] = True
        from_plain = np.repeat(is_plain, counts)
        out = np.empty(len(from_plain), np.int32)
        out[from_plain] = joined
        out[~from_plain] = np.fromiter(chain.from_iterable(each), np.int32)
        return out, counts

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts one after the other, and each text's first."""
        words = words_of(data, offsets, BLANKS, True, MARKS)
        # Special tokens are written with <| and count in lower case only, so
        # a word that may hold one keeps its letters as they are.
        special = np.flatnonzero((data[:-1] == 60) & (data[1:] == 124))
        for w in np.unique(np.searchsorted(words.starts, special, "right") - 1):
            words.data[words.starts[w] : words.ends[w]] = data[words.starts[w] : words.ends[w]]
        hashes, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self._hashes) + len(hashes) > REMEMBERED_WORDS:
            self._forget()
            self._starts = np.zeros(max(REMEMBERED_WORDS, len(hashes)) + 1, np.int64)
        place = np.searchsorted(self._hashes, hashes)
        known = np.append(self._hashes, np.uint64(0))[place] == hashes
        known &= place < len(self._hashes)
        new = np.flatnonzero(~known)
        if len(new):
            whole = words.data.tobytes()
            texts = [whole[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())]
            ids, counts = self._encode(texts)
            begin = len(self._hashes)
            ends = self._starts[begin] + np.cumsum(counts)
            if ends[-1] > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros(max(len(self._ids), int(ends[-1])), np.int32)])
            self._ids[self._starts[begin] : ends[-1]] = ids
            self._starts[begin + 1 : begin + 1 + len(new)] = ends
            self._numbers = np.insert(self._numbers, place[new], np.arange(begin, begin + len(new)))
            self._hashes = np.insert(self._hashes, place[new], hashes[new])
        number = self._numbers[np.searchsorted(self._hashes, hashes)][word]
        count = self._starts[number + 1] - self._starts[number]
        ends = np.concatenate([[0], np.cumsum(count)])
        take = np.arange(ends[-1]) + np.repeat(self._starts[number] - ends[:-1], count)
        return self._ids[take], ends[words.first]


def _tokenise(tokenizer: bytes, window: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer)
        task, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64).tolist()
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for begin, data, offsets in slices(batch["text"], SLICE_BYTES // 2):
                rows = []
                ids, edges = tokens.ids(data, offsets)
                for text, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    own = np.append(ids[a:b], np.int32(END_OF_TEXT)).astype("<i4")
                    for piece, start in enumerate(range(0, len(own), window)):
                        part = own[start : start + window]
                        rows.append((
                            doc_ids[begin + text], piece, start, len(part), zlib.crc32(part.tobytes()),
                            part if keep_ids else None, task, seen[len(part)],
                        ))
                        seen[len(part)] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE)], schema=_PIECE)

    return cut


_PIECE = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32())), ("task", pa.int32()), ("nth", pa.int64()),
])
