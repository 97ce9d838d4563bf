"""Hard negatives for contrastive training, by angular triangle filtering.

The angle between two vectors is at least the difference and at most the sum
of their angles to any third direction.  Every vector is stored with its
angles to a few reference directions, next to vectors of similar angles.  For
an anchor and a window of stored vectors these angles bound the cosine, and
the norms turn that into bounds of the score.  Only windows whose bounds
overlap the wanted scores are scored, in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import RunStore
from .repeats import one_row_each

# A component x counts as floor(SCALE * x).  Beyond LARGEST it is cut, so that
# scores of up to 8,192 components are exact in 64-bit floats.
SCALE, LARGEST = 256, 2**20
# Reference directions, and the rows (those with the smallest hash of their
# id) that they are chosen from.
REFERENCES, SAMPLE_ROWS = 16, 4096
# Stored vectors that share one pair of bounds.
WINDOW_ROWS = 512
# Anchors sent to the tasks at once, each with its vector; more take further
# passes over the stored vectors.
ANCHORS_AT_ONCE = 16_384
# Slots whose scores with a window are worked out at once.
SLOTS_AT_ONCE = 2048
# Stored angles are rounded to 32 bits, and arc cosines are inexact near 0.
ANGLE_SLACK = 2e-6

_INDEXED = "vec_id long, label long, vector array<int>, norm double, angles array<float>, nearest int, angle float, is_anchor boolean"


@dataclass(frozen=True)
class Anchors:
    """Anchors of one pass, ordered by id, with scaled vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` is a
    condition on these that selects the anchors.  A score is the inner product
    of two vectors of whole numbers, floor(256 * x) for each component x.  The
    positives of an anchor are the ``positives`` best other rows of its label.
    The negatives of a positive are the ``negatives`` best rows of another
    label whose score is between ``low`` and ``high`` per cent of the
    positive's.  Equal scores are ordered by id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, label or
    vector and those with a null or infinite component take no part.  Of rows that
    share an id, the smallest by label and vector counts.  A shorter vector
    counts as followed by zeros, so an empty one scores 0 with all.
    """
    spark = vectors.sparkSession
    store = RunStore(spark, "hard-negatives")
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        "embedding", anchor.alias("is_anchor"),
    ).where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    usable = one_row_each(usable, "vec_id", store)
    sample = usable.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS)
    references = _references(_scaled(sample.toArrow()["embedding"]))

    rows = usable.mapInArrow(lambda batches: _with_angles(batches, references), _INDEXED)
    # Ids are in the order too, so that equal vectors can be dealt to many tasks.
    order = ["nearest", "angle", "vec_id"]
    store.write(rows.repartitionByRange(*order).sortWithinPartitions(*order), "index")
    index = store.read("index", rows.schema)

    mined = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    store.write(spark.createDataFrame([], mined), "mined/pass=0")
    last, number = None, 0
    chosen = index.where("is_anchor").drop("is_anchor", "nearest", "angle")
    while True:
        block = chosen if last is None else chosen.where(F.col("vec_id") > last)
        table = block.orderBy("vec_id").limit(anchors_at_once).toArrow()
        if not table.num_rows:
            return spark.read.schema(mined).parquet(store.path("mined")).drop("pass")
        anchors = _anchors(table)
        last, number = int(anchors.ids[-1]), number + 1
        store.write(_mine(index, anchors, positives, negatives, low, high), f"mined/pass={number}")


def _mine(index: DataFrame, anchors: Anchors, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Both searches of one pass: the anchors' positives, then the negatives of each."""
    stored = index.select("vec_id", "label", "vector", "norm", "angles")
    everything = np.full(len(anchors.ids), -(2**62)), np.full(len(anchors.ids), 2**62)
    owner = np.arange(len(anchors.ids))

    def same_label(batches):
        return _search(batches, anchors, owner, *everything, positives, same=True)

    found = _best(stored.mapInArrow(same_label, "slot int, vec_id long, score long"), positives)
    # At most ``positives`` rows an anchor.
    best = found.toArrow().sort_by([("slot", "ascending"), ("rank", "ascending")])
    slots, ids, scores = (best[c].to_numpy() for c in ("slot", "vec_id", "score"))
    least, most = -(-low * scores // 100), high * scores // 100

    def other_labels(batches):
        return _search(batches, anchors, slots, least, most, negatives, same=False)

    pairs = index.sparkSession.createDataFrame(pa.table({
        "slot": pa.array(np.arange(len(slots), dtype=np.int32)), "anchor_id": anchors.ids[slots],
        "positive_id": ids, "positive_score": scores,
    }))
    # As many rows as positives: bounded by the anchors of a pass.
    return _best(stored.mapInArrow(other_labels, "slot int, vec_id long, score long"), negatives).join(F.broadcast(pairs), "slot").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _best(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` rows of each slot; every task sends no more than that."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists as rows of one matrix, shorter ones followed by zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _scaled(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.clip(np.floor(SCALE * _matrix(embeddings)), -LARGEST, LARGEST)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``; missing components are 0."""
    common = min(a.shape[1], b.shape[1])
    return a[:, :common] @ b[:, :common].T


def _references(sample: np.ndarray) -> np.ndarray:
    """Unit vectors of the sample, each the farthest in angle from those before it."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, max(1, sample.shape[1]))
    chosen, closest = [0], units @ units[0]
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def _with_angles(batches: Iterator[pa.RecordBatch], references: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _scaled(batch["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        cosines = _products(vectors, references) / np.maximum(norms, 1)[:, None]
        angles = np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)
        yield pa.record_batch({
            "vec_id": batch["vec_id"], "label": batch["label"], "vector": _lists(vectors.astype(np.int32)), "norm": norms,
            "angles": _lists(angles),
            "nearest": angles.argmin(axis=1).astype(np.int32), "angle": angles.min(axis=1), "is_anchor": batch["is_anchor"],
        })


def _anchors(table: pa.Table) -> Anchors:
    return Anchors(
        table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"]), table["norm"].to_numpy(), _matrix(table["angles"])
    )


def score_bounds(
    norms: np.ndarray, angles: np.ndarray, window_norms: np.ndarray, window_angles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each vector with any of a window's.

    ``norms`` and ``angles`` (one column a reference) are those of the vectors,
    ``window_norms`` and ``window_angles`` those of the window's members.
    """
    first, last = window_angles.min(axis=0), window_angles.max(axis=0)
    nearest = np.maximum(np.maximum(first - angles, angles - last), 0).max(axis=1) - ANGLE_SLACK
    # Two angles that add up to more than a half turn leave the rest of the full turn.
    reach = np.where(angles + first >= np.pi, 2 * np.pi - angles - first, np.minimum(angles + last, np.pi))
    farthest = reach.min(axis=1) + ANGLE_SLACK
    short, long = norms * window_norms.min(), norms * window_norms.max()
    top, bottom = np.cos(np.maximum(nearest, 0)), np.cos(np.minimum(farthest, np.pi))
    return (
        np.floor(bottom * np.where(bottom > 0, short, long) - 1), np.ceil(top * np.where(top > 0, long, short) + 1)
    )


def _search(
    batches: Iterator[pa.RecordBatch], anchors: Anchors, owner: np.ndarray, least: np.ndarray, most: np.ndarray, count: int, same: bool
) -> Iterator[pa.RecordBatch]:
    """The best ``count`` rows of a task for each slot.

    Slot s belongs to anchor ``owner[s]`` and takes scores from ``least[s]`` to
    ``most[s]``, of rows with the anchor's label or of all others.
    """
    slots, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A row must score this much to be among the best so far.
    needed = least.copy()
    for batch in batches:
        found = [(slots, ids, scores)]
        for begin in range(0, batch.num_rows, WINDOW_ROWS):
            window = batch.slice(begin, WINDOW_ROWS)
            window = window.take(pa.compute.sort_indices(window["vec_id"]))
            lowest, highest = score_bounds(anchors.norms, anchors.angles, window["norm"].to_numpy(), _matrix(window["angles"]))
            open_slots = np.flatnonzero((highest[owner] >= needed) & (lowest[owner] <= most))
            if len(open_slots):
                found.append(_best_of_window(window, anchors, owner, open_slots, needed, most, count, same))
        slots, ids, scores = (np.concatenate(parts) for parts in zip(*found))
        order = np.lexsort((ids, -scores, slots))
        slots, ids, scores = slots[order], ids[order], scores[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        full = place == count - 1
        needed[slots[full]] = scores[full]
        slots, ids, scores = (values[place < count] for values in (slots, ids, scores))
    yield pa.record_batch({"slot": slots.astype(np.int32), "vec_id": ids, "score": scores})


def _best_of_window(window, anchors, owner, open_slots, needed, most, count, same):
    """The best ``count`` rows of a window, which is ordered by id, for each open slot."""
    ids, labels, vectors = window["vec_id"].to_numpy(), window["label"].to_numpy(), _matrix(window["vector"])
    out = []
    for begin in range(0, len(open_slots), SLOTS_AT_ONCE):
        slots = open_slots[begin : begin + SLOTS_AT_ONCE]
        used, place = np.unique(owner[slots], return_inverse=True)
        score = _products(anchors.vectors[used], vectors).astype(np.int64)[place]
        allowed = labels == anchors.labels[owner[slots], None]
        allowed = allowed & (ids != anchors.ids[owner[slots], None]) if same else ~allowed
        fits = allowed & (score >= needed[slots, None]) & (score <= most[slots, None])
        some = np.flatnonzero(fits.any(axis=1))
        # Of equal scores the smaller id, which stands further left, has the smaller key.
        keys = np.where(fits[some], np.arange(len(ids)) - score[some] * len(ids), np.iinfo(np.int64).max)
        best = np.argpartition(keys, min(count, len(ids)) - 1, axis=1)[:, :count]
        row, column = np.repeat(some, best.shape[1]), best.ravel()
        kept = fits[row, column]
        out.append((slots[row[kept]], ids[column[kept]], score[row[kept], column[kept]]))
    return tuple(np.concatenate(parts) for parts in zip(*out))
