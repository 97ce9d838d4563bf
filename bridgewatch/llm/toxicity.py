"""Severity of toxic language by cumulative-link ordinal regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import NOT_ALPHANUMERIC, Words, in_small_batches, mix, slices, words_of

# Labelled documents used for fitting: those with the smallest hash of their id.
TRAINING_ROWS = 10_000
# A feature must occur in this many of them, and this many standard errors
# more often in toxic or in clean ones, to get a weight.
MIN_DOCUMENTS, MIN_Z = 5, 5.0
STEM_BYTES = 5


@dataclass(frozen=True)
class SeverityModel:
    """One weight per feature, shared by all thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit_severity(docs: DataFrame, grades: DataFrame, max_rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit P(grade > k) = sigmoid(w.x - threshold_k) to labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``grades`` has ``doc_id`` and an
    integer ``grade``, 0 for clean.  Rows without an id or a grade are left
    out, and so are grades without a document.  Features are the words and
    word stems present in a text.  If toxic rows all carry grade 1, they are
    parted into three grades by how many features typical of them they hold.
    Without any toxic or any clean row every document scores 0.
    """
    order = F.xxhash64("doc_id")
    chosen = grades.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(order, "doc_id").limit(max_rows)
    # At most max_rows ids.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = in_small_batches(sample).mapInArrow(_features, "doc_id long, grade int, features array<long>").toArrow()
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    grade = table["grade"].to_numpy()
    lists = table["features"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    row = np.repeat(np.arange(len(grade)), np.diff(lists.offsets.to_numpy()))
    features, column = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    grade, row = grade[order], rank[row]

    toxic = grade > 0
    if not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([np.inf]))
    seen = np.bincount(column, minlength=len(features))
    bad = np.bincount(column, weights=toxic[row], minlength=len(features))
    share = toxic.mean()
    z = (bad - seen * share) / np.sqrt(seen * share * (1 - share))
    kept = (seen >= MIN_DOCUMENTS) & (np.abs(z) >= MIN_Z)
    place = np.cumsum(kept) - 1
    row, column = row[kept[column]], place[column[kept[column]]]
    if grade.max() == 1:
        typical = np.bincount(row, weights=z[kept][column] > 0, minlength=len(grade))
        grade = np.where(toxic, 1 + np.searchsorted(np.quantile(typical[toxic], [1 / 3, 2 / 3]), typical), 0)
    weights, thresholds = _ordinal_fit(row, column, int(kept.sum()), grade)
    return SeverityModel(features[kept], weights, thresholds)


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity grade of each document.

    Takes ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``,
    ``severity`` (expected grade), ``p_toxic`` (probability of a grade above
    0) and ``toxic`` (whether that is at least one half).  An empty or null
    text has no features and gets the grade of a text without any.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = _exceeded(batch["text"], model)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].cast(pa.int64()), "severity": pa.array(p.sum(axis=1)),
                "p_toxic": pa.array(p[:, 0]), "toxic": pa.array(p[:, 0] >= 0.5),
            })

    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(score, "doc_id long, severity double, p_toxic double, toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs``, with all columns, without the rows that are more likely toxic
    than not.  Each row is judged by its own ``text``, whatever its id."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_exceeded(batch["text"], model)[:, 0] < 0.5))

    return in_small_batches(docs).mapInArrow(keep, docs.schema)


def _exceeded(texts: pa.Array, model: SeverityModel) -> np.ndarray:
    """Probability that each text's grade is above each threshold."""
    above = [np.zeros((0, len(model.thresholds)))]
    for _, data, offsets in slices(texts):
        text, found = _present(words_of(data, offsets, NOT_ALPHANUMERIC, True), model.features)
        total = np.bincount(text, weights=model.weights[found], minlength=len(offsets) - 1)
        above.append(_sigmoid(total[:, None] - model.thresholds))
    return np.concatenate(above)


def _word_features(words: Words) -> np.ndarray:
    """Hash of each word, followed by the hash of its first bytes."""
    stems = Words(words.data, words.offsets, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES), words.first)
    return np.concatenate([words.hashes(), mix(stems.hashes())])


def _present(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Known features of each text, each once: text index and feature index."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    features = _word_features(words)
    place = np.minimum(np.searchsorted(known, features), len(known) - 1)
    hit = np.flatnonzero(known[place] == features)
    text = np.searchsorted(words.first, hit % max(1, len(words.starts)), "right") - 1
    return np.divmod(np.unique(text * len(known) + place[hit]), len(known))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = []
        for _, data, offsets in slices(batch["text"]):
            words = words_of(data, offsets, NOT_ALPHANUMERIC, True)
            both = _word_features(words).reshape(2, -1)
            lists += [np.unique(both[:, a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.record_batch({
            "doc_id": batch["doc_id"].cast(pa.int64()), "grade": batch["grade"],
            "features": pa.array(lists, pa.list_(pa.int64())),
        })


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _ordinal_fit(row, column, n_features, grade, steps=400, rate=0.1, penalty=1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood (Adam)."""
    levels = int(grade.max())
    # Thresholds are a first one and positive gaps, so they stay in order.
    values = np.concatenate([np.zeros(n_features), [1.0], np.zeros(levels - 1)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    at = np.arange(len(grade))
    for step in range(1, steps + 1):
        weights, gaps = values[:n_features], np.exp(values[n_features + 1 :])
        thresholds = np.cumsum(np.concatenate([values[n_features : n_features + 1], gaps]))
        score = np.bincount(row, weights=weights[column], minlength=len(grade))
        above = np.ones((len(grade), levels + 2))
        above[:, 1:-1] = _sigmoid(score[:, None] - thresholds)
        above[:, -1] = 0
        p = np.maximum(above[at, grade] - above[at, grade + 1], 1e-12)
        slope = above * (1 - above)
        by_threshold = np.zeros((len(grade), levels + 2))
        by_threshold[at, grade] -= slope[at, grade] / p
        by_threshold[at, grade + 1] += slope[at, grade + 1] / p
        by_threshold = by_threshold[:, 1:-1]
        to_weights = np.bincount(column, weights=-by_threshold.sum(axis=1)[row], minlength=n_features)
        to_thresholds = by_threshold.sum(axis=0)[::-1].cumsum()[::-1]
        gradient = np.concatenate([to_weights, to_thresholds[:1], to_thresholds[1:] * gaps]) / len(grade)
        gradient[:n_features] -= penalty * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        values = values + rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(values[n_features + 1 :])
    return values[:n_features], np.cumsum(np.concatenate([values[n_features : n_features + 1], gaps]))
