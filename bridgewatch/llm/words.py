"""Words of many texts at once, as numpy arrays over the UTF-8 bytes.

Every separator set used in this package is ASCII, and no byte of a
multi-byte UTF-8 character is ASCII, so cutting bytes cuts characters rightly.
Hashes are 64-bit Rabin-Karp sums, finished with a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# The six ASCII blanks: tab, line feed, vertical tab, form feed, carriage return, space.
BLANKS = bytes([9, 10, 11, 12, 13, 32])
# Every ASCII byte that is neither a digit nor a lower-case letter.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))

# Odd multipliers of the two rolling sums, over bytes and over words.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95

# Text handled at once, in bytes: keeps the temporaries, about 60 times as
# large, within a task's memory.  A longer text is handled alone.
SLICE_BYTES = 1 << 19

# Rows sent to Python at once, in bytes.  Spark by default counts rows only,
# and 10,000 long texts at once can exceed an executor's memory.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Words:
    """Words of ``n_texts`` texts in order.

    ``data`` holds all bytes; word w is ``data[starts[w]:ends[w]]``, and the
    words of text t are those from ``first[t]`` to ``first[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        powers, inverses = _powers(BYTE_BASE, len(self.data) + 1)
        sums = _prefix_sums(_byte_values()[self.data] * powers[: len(self.data)])
        return mix((sums[self.ends] - sums[self.starts]) * inverses[self.starts])

    def windows(self, size: int, word_hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within a text."""
        if word_hashes is None:
            word_hashes = self.hashes()
        n = len(word_hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        text = np.repeat(np.arange(self.n_texts), self.counts())
        at = np.flatnonzero(text[:n] == text[size - 1 :])
        powers, inverses = _powers(WORD_BASE, len(word_hashes) + 1)
        sums = _prefix_sums(word_hashes * powers[: len(word_hashes)])
        return at, mix((sums[at + size] - sums[at]) * inverses[at])


def words_of(
    data: np.ndarray, offsets: np.ndarray, separators: bytes, fold_case: bool, marks: bytes = b""
) -> Words:
    """Cut texts, given as bytes and their n + 1 offsets, into words.

    Words are also cut between an ASCII letter and one of ``marks``, in either
    order, but not after an apostrophe.
    """
    if fold_case:
        data = _lower_table()[data]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_separator_table(separators)[data], out=inside[:-1])
    begins, stops = inside.copy(), np.zeros(len(data) + 1, bool)
    begins[1:] &= ~inside[:-1]
    stops[1:] = inside[:-1] & ~inside[1:]
    # Texts touch without a separator, so a word also ends where its text does.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges] |= inside[edges - 1]
    if marks:
        kind = _kinds(marks)[data]
        cut = np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1
        cut = cut[data[cut - 1] != 39]
        begins[cut] = stops[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session from now on sends Python about BATCH_BYTES at
    once, unless it sets a size of its own.  A longer row goes alone."""
    conf = df.sparkSession.conf
    if _BATCH_SETTING not in conf.getAll:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes: index of the first text, their
    bytes, and their offsets.  A null text counts as empty."""
    begin = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if len(chunk) == 0:
            continue
        _, offset_buffer, data_buffer = chunk.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield begin + at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            at = to
        begin += len(chunk)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


# Powers kept between calls; a longer text has its own worked out and let go.
KEPT_POWERS = SLICE_BYTES + 1


@lru_cache(maxsize=2)
def _powers_to(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    back = np.full(n, pow(base, -1, 1 << 64), np.uint64)
    back[0] = 1
    return np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2^64, at least ``n`` of each."""
    if n > KEPT_POWERS:
        return _powers_to.__wrapped__(base, n)
    return _powers_to(base, KEPT_POWERS)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


@lru_cache(maxsize=1)
def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


@lru_cache(maxsize=2)
def _kinds(marks: bytes) -> np.ndarray:
    """1 for ASCII letters, 2 for ``marks``, 9 for any other byte."""
    table = np.full(256, 9, np.uint8)
    table[65:91] = table[97:123] = 1
    table[list(marks)] = 2
    return table


@lru_cache(maxsize=4)
def _separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table
