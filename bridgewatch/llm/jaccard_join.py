"""Exact similarity join of documents on the Jaccard index of their word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import RunStore
from . import census
from .components import connected_components
from .words import BLANKS, mix, slices, words_of

# The order of all n-grams by hash is cut into this many equal ranges.
FRAGMENT_BITS = 3
FRAGMENTS = 1 << FRAGMENT_BITS
# Links within a group are counted between blocks of about so many sets, with
# about so many n-grams, that many of which are looked at together.
BLOCK_SETS = 512
BLOCK_GRAMS = 1 << 20
_COLUMNS = 4096
_SKETCH = (
    "doc_id long, n_shingles long, set_hash long, commonness double, "
    "fragments array<array<long>>, prefix array<struct<gram: long, place: long>>"
)


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """Link documents whose sets of ``size``-word n-grams have a Jaccard index
    of at least ``percent`` hundredths, and return each document's group.

    Words are parted by ASCII blanks, with A-Z in lower case.  A text of fewer
    words has its whole sequence as its only n-gram; one without words (or
    null) has none, and links with nothing.  Takes columns ``doc_id`` and
    ``text``.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable by links), ``representative``
    (smallest id with the same set) and, unless ``count_links`` is off,
    ``n_links`` (how many other sets are similar enough to this one).  Rows that share an id count as one document; a row
    without an id links with nothing and has a null component.

    How: the n-gram order is cut into fragments.  N-grams found in one
    document only cannot overlap, so they only lower the bound, kept for each
    fragment, on what two sets can share.  Pairs that the bound and a shared
    rare n-gram admit have their overlap counted fragment by fragment, and
    the counts summed.  First each bucket of a rare n-gram is compared with
    its most typical member alone, which joins large groups of near copies
    without listing their pairs; then only pairs across groups remain.  As
    similar sets are always in one group, links are then counted within each
    group, block against block, and only the counts are returned.
    """
    store = RunStore(docs.sparkSession, "jaccard-join")
    store.write(_sketches(docs, size, percent), "sketches")
    sketches = store.read("sketches", _SKETCH)

    same = "n_shingles", "set_hash"
    sets = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("id"))
    candidates = (
        sketches.where("prefix IS NOT NULL")
        .join(sets.select(F.col("id").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "commonness", "fragments", "prefix")
    )
    shared = F.struct(*[F.size(F.col("fragments")[i]).alias(f"f{i}") for i in range(FRAGMENTS)]).alias("shared")
    store.write(candidates.select("id", "n", "commonness", shared, F.inline("prefix")), "grams")
    grams = store.read("grams")
    fragments = candidates.select("id", "n", "fragments")

    typical = F.max(F.struct("commonness", "id", "n", "shared", "place")).alias("c")
    centres = grams.groupBy("gram").agg(typical, F.count("*").alias("members")).where("members > 1")
    near = grams.alias("x").join(centres, "gram").where(
        (F.col("x.id") != F.col("c.id")) & _may_link("x", "c", percent)
    )
    store.write(_links(near, "x", "c", fragments, percent), "links-to-centres")
    to_centres = store.read("links-to-centres", "a long, b long")
    groups = connected_components(to_centres, store, "first")

    grouped = grams.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = (
        grouped.groupBy("gram", "component").agg(F.count("*").alias("members"))
        .groupBy("gram").agg(F.max(F.struct("members", "component"))["component"].alias("largest"), F.count("*").alias("parts"))
        .where("parts > 1").drop("parts")
    )
    store.write(grouped.join(largest, "gram"), "split-buckets")
    split = store.read("split-buckets")
    across = split.where("component != largest").alias("x").join(split.alias("y"), "gram").where(
        (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id")))
        & _may_link("x", "y", percent)
    )
    store.write(_links(across, "x", "y", fragments, percent), "links-across")
    links = to_centres.unionByName(store.read("links-across", "a long, b long"))
    groups = connected_components(links, store, "all")

    placed = sets.join(groups, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component_id"), F.col("id").alias("representative")
    )
    own = F.col("doc_id")
    columns = [
        "doc_id", "n_shingles",
        F.when(own.isNotNull(), F.coalesce("component_id", own)).alias("component_id"),
        F.when(own.isNotNull(), F.coalesce("representative", own)).alias("representative"),
    ]
    if count_links:
        counts = _link_counts(groups, fragments, percent).withColumnRenamed("id", "representative")
        placed = placed.join(counts, "representative", "left")
        columns.append(F.when(own.isNotNull(), F.col("n_links")).alias("n_links"))
    found = sketches.select("doc_id", *same).join(placed, [*same], "left").select(*columns)
    return found.fillna(0, ["n_links"]) if count_links else found


def _link_counts(groups: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """How many others each set of a group is similar enough to: ``id``, ``n_links``."""
    members = fragments.select("id", "n").join(groups, "id")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_GRAMS)).alias("blocks")
    dealt = members.join(members.groupBy("component").agg(blocks), "component").select(
        "id", "component", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "blocks"
    )
    paired = dealt.join(fragments, "id").select(
        "component", "id", "n", "block", F.flatten("fragments").alias("grams"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
    )
    key = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")

    def count(table: pa.Table) -> pa.Table:
        block, n = table["block"].to_numpy(), table["n"].to_numpy()
        x, y = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        lone = table["low"][0] != table["high"][0] and block.min() == block.max()
        grams = table["grams"].combine_chunks()
        row = np.repeat(np.arange(len(n)), grams.value_lengths().to_numpy())
        _, gram, times = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # N-grams of a single set are in no overlap.
        number = np.cumsum(times > 1) - 1
        row, gram = row[times[gram] > 1], number[gram[times[gram] > 1]]
        order = np.argsort(gram, kind="stable")
        row, gram = row[order], gram[order]
        overlap = np.zeros((len(x), len(y)), np.int64)
        for begin in range(0, 0 if lone or not len(gram) else int(gram[-1]) + 1, _COLUMNS):
            a, b = np.searchsorted(gram, [begin, begin + _COLUMNS])
            has = np.zeros((len(n), _COLUMNS), np.float32)
            has[row[a:b], gram[a:b] - begin] = 1
            overlap += (has[x] @ has[y].T).astype(np.int64)
        linked = ((100 + percent) * overlap >= percent * (n[x][:, None] + n[y])) & (x[:, None] != y)
        links = np.zeros(len(n), np.int64)
        links[x] = linked.sum(axis=1)
        if block.min() != block.max():
            links[y] = linked.sum(axis=0)
        return pa.table({"id": table["id"], "n_links": pa.array(links)})

    counted = paired.select("component", *key, "block", "id", "n", "grams").groupBy("component", "low", "high")
    return counted.applyInArrow(count, "id long, n_links long").groupBy("id").agg(F.sum("n_links").alias("n_links"))


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether two sets that share an n-gram of their prefixes can be similar
    enough: by what they can share in each fragment, and, if this n-gram is
    the first that they share, by what follows it."""
    def col(side, name):
        return F.col(f"{side}.{name}")

    total = percent * (col(x, "n") + col(y, "n"))
    by_place = F.least(col(x, "n") - col(x, "place"), col(y, "n") - col(y, "place"))
    by_fragment = sum(F.least(col(x, f"shared.f{i}"), col(y, f"shared.f{i}")) for i in range(FRAGMENTS))
    return ((100 + percent) * by_place >= total) & ((100 + percent) * by_fragment >= total)


def _links(pairs: DataFrame, x: str, y: str, fragments: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose overlap, counted by fragment and summed, is enough."""
    ids = F.col(f"{x}.id"), F.col(f"{y}.id")
    pairs = pairs.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()
    left = fragments.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("fragments").alias("in_a"))
    right = fragments.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("fragments").alias("in_b"))
    partial = F.zip_with("in_a", "in_b", lambda p, q: F.size(F.array_intersect(p, q)))
    overlap = F.aggregate(partial, F.lit(0), lambda total, part: total + part)
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", "n_a", "n_b", overlap.alias("overlap"))
        .where((100 + percent) * F.col("overlap") >= percent * (F.col("n_a") + F.col("n_b")))
        .select("a", "b").distinct()
    )


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set in short; its n-grams only where it can have a partner."""
    blocks = census.deal(docs, F.col("doc_id"), F.col("text"))

    def sketch(table: pa.Table, levels: np.ndarray) -> pa.Table:
        text, grams = shingles(table["text"], size)
        distinct = np.unique(grams)
        level = levels[np.searchsorted(distinct, grams)]
        n = np.bincount(text, minlength=table.num_rows)
        sums = np.zeros(table.num_rows, np.uint64)
        np.add.at(sums, text, mix(grams))
        needed = -(-percent * n // 100)
        shared = np.bincount(text, weights=level > 0, minlength=table.num_rows).astype(np.int64)
        rank = np.bincount(text, weights=level, minlength=table.num_rows) / np.maximum(n, 1)
        alive = (n > 0) & (shared >= needed)

        # Rare first; an n-gram's place counts those that stand before it.
        order = np.lexsort((grams, level, text))
        begins = np.concatenate([[0], np.cumsum(n)])
        place = np.arange(len(order)) - np.repeat(begins[:-1], n)
        lead = alive[text[order]] & (level[order] > 0) & (place <= np.repeat(n - needed, n))
        prefix = pa.StructArray.from_arrays(
            [pa.array(grams[order][lead].view(np.int64)), pa.array(place[lead])], ["gram", "place"]
        )
        held = alive[text] & (level > 0)
        cell = text[held] * FRAGMENTS + (grams[held] >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
        cells = np.bincount(cell, minlength=table.num_rows * FRAGMENTS)
        parts = pa.ListArray.from_arrays(_offsets(cells), pa.array(grams[held].view(np.int64)))
        return pa.table({
            "doc_id": table["id"],
            "n_shingles": pa.array(n, pa.int64()),
            "set_hash": pa.array(sums.view(np.int64)),
            "commonness": pa.array(rank, pa.float64()),
            "fragments": _lists(np.where(alive, FRAGMENTS, 0), parts.filter(pa.array(np.repeat(alive, FRAGMENTS))), alive),
            "prefix": _lists(np.bincount(text[order][lead], minlength=table.num_rows), prefix, alive),
        })

    asked = census.levels(blocks, lambda table: shingles(table["text"], size)[1], width=4)
    return census.answered(blocks, asked, sketch, _SKETCH)


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())


def _lists(counts: np.ndarray, values: pa.Array, present: np.ndarray) -> pa.Array:
    """One list per row, null where not ``present``."""
    return pa.ListArray.from_arrays(_offsets(counts), values, mask=pa.array(~present))


def shingles(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text: text index and hash, ordered by both."""
    rows, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for begin, data, offsets in slices(texts):
        words = words_of(data, offsets, BLANKS, True)
        hashes = words.hashes()
        at, values = words.windows(size, hashes)
        text = np.searchsorted(words.first, at, "right") - 1
        count = words.counts()
        for few in range(1, size):
            short = np.flatnonzero(count == few)
            whole = np.full(len(short), few, np.uint64)
            for k in range(few):
                whole = mix(whole + hashes[words.first[short] + k])
            text, values = np.concatenate([text, short]), np.concatenate([values, whole])
        order = np.lexsort((values, text))
        text, values = text[order], values[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
        rows.append(text[new] + begin)
        grams.append(values[new])
    return np.concatenate(rows), np.concatenate(grams)
