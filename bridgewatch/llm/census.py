"""Counts, over all texts, of hashes that are far more numerous than texts.

Sending one row per hash would cost several times the hash itself.  Here texts
are dealt into blocks of a few megabytes; each block sends its distinct hashes
packed in sorted runs, one run per hash range; each range adds up its runs and
answers with one byte per hash, in the order in which it was asked.  A hash
that every text holds is sent once per block, so no range grows hot.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = "__block"
BLOCK_BYTES = 4 << 20
_RUNS = "block long, range long, hashes binary, counts binary"
_ANSWERS = "block long, range long, levels binary"


@dataclass(frozen=True)
class Blocks:
    """Texts dealt into blocks, and the number of hash ranges as a power of two."""

    texts: DataFrame
    range_bits: int


def deal(docs: DataFrame, id_column: Column, text_column: Column, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """``docs`` as columns ``id`` and ``text``, dealt by hash into blocks of
    about ``block_bytes`` bytes of text.  Blocks and ranges grow in number,
    not in size, with the data."""
    texts = docs.select(id_column.alias("id"), text_column.alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    key = F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias(BLOCK)
    return Blocks(texts.select(key, "id", "text"), max(1, int(blocks - 1).bit_length()))


def levels(blocks: Blocks, hashes_of: Callable[[pa.Table], np.ndarray], width: int) -> DataFrame:
    """How common each hash of each block is, over all blocks.

    ``hashes_of`` gives the hashes of one block, repeats included.  ``width``
    is the bytes sent of each hash, 8 or 4; with 4, two hashes may count as
    one, about once in 2^32 pairs of a range, and a count may so be too high
    but never too low.  Read the answers with :func:`answered`.
    """
    bits = blocks.range_bits

    def ask(table: pa.Table) -> pa.Table:
        distinct, counts = np.unique(hashes_of(table), return_counts=True)
        ranges = distinct >> np.uint64(64 - bits)
        if width == 4:
            distinct = ((distinct << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
        counts = np.minimum(counts, 65535).astype(np.uint16)
        edges = np.concatenate([np.flatnonzero(np.diff(ranges, prepend=ranges[:1] + np.uint64(1))), [len(ranges)]])
        spans = list(zip(edges[:-1], edges[1:]))
        block = table[BLOCK][0].as_py()
        return pa.table({
            "block": pa.array([block] * len(spans), pa.int64()),
            "range": pa.array([int(ranges[a]) for a, _ in spans], pa.int64()),
            "hashes": pa.array([distinct[a:b].tobytes() for a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
        })

    def add_up(table: pa.Table) -> pa.Table:
        runs = table["hashes"].to_pylist()
        hashes = np.frombuffer(b"".join(runs), np.uint32 if width == 4 else np.uint64)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint16)
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
        totals = np.add.reduceat(counts[order].astype(np.int64), first)
        level = np.floor(np.log2(totals)).astype(np.uint8)
        answer = np.empty(len(hashes), np.uint8)
        answer[order] = np.repeat(level, np.diff(first, append=len(hashes)))
        ends = np.cumsum([len(r) // width for r in runs])
        return pa.table({
            "block": table["block"],
            "range": table["range"],
            "levels": pa.array([answer[e - len(r) // width : e].tobytes() for r, e in zip(runs, ends)], pa.binary()),
        })

    return (
        blocks.texts.groupBy(BLOCK).applyInArrow(ask, _RUNS)
        .groupBy("range").applyInArrow(add_up, _ANSWERS)
    )


def answered(
    blocks: Blocks, answers: DataFrame, finish: Callable[[pa.Table, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """``finish(table, levels)`` for each block: the levels of its distinct
    hashes in ascending order, each the binary logarithm of the hash's count,
    rounded down (0: it occurs once)."""

    def join(table: pa.Table, runs: pa.Table) -> pa.Table:
        runs = runs.sort_by("range")
        return finish(table, np.frombuffer(b"".join(runs["levels"].to_pylist()), np.uint8))

    return blocks.texts.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(join, schema)
