"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bridgewatch.llm.hard_negatives import mine_hard_negatives, score_bounds

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, slot string"


def brute_force(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    known = {}
    for i, label, vector, *_ in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        known[i] = min(known.get(i, (label, vector)), (label, vector))
    scaled = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, (label, v) in known.items()}
    out = set()
    for anchor in filter(is_anchor, scaled):
        label, vector = scaled[anchor]
        score = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in scaled.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if scaled[i][0] == label][:positives]:
            fits = [i for i in order if scaled[i][0] != label and low * score[positive] <= 100 * score[i] <= high * score[positive]]
            out |= {(anchor, positive, r + 1, i, score[positive], score[i]) for r, i in enumerate(fits[:negatives])}
    return out


def mined(df, **options):
    return [tuple(r) for r in mine_hard_negatives(df, F.expr("vec_id % 10 = 0"), **options).collect()]


@pytest.fixture(scope="module")
def vectors():
    """Clusters, equal vectors, ties, repeated ids and vectors that cannot take part."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    rows = []
    for i in range(700):
        v = centres[i % 6] + 0.3 * draw.normal(size=12) if i % 3 else centres[0]
        rows.append((i, int(draw.integers(0, 4)), [float(np.float32(x)) for x in v / np.linalg.norm(v)], 1, "x"))
    rows += [(i, 1, rows[i + 1][2], None, None) for i in range(0, 60, 7)] + rows[:5]
    odd = [None, [], [0.0] * 12, [1.0], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.5] * 11, [0.1] * 20]
    rows += [(1000 + 5 * i, i % 4, v, 1, "x") for i, v in enumerate(odd)]
    return rows + [(2000, None, [0.5] * 12, 1, "x"), (None, 1, [0.5] * 12, 1, "x")]


def test_all_pairs_give_the_same_rows(spark, vectors):
    df = spark.createDataFrame(vectors, SCHEMA).repartition(7)
    got, want = mined(df), brute_force(vectors, lambda i: i % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 1000


def test_several_passes_and_other_limits(spark, vectors):
    df = spark.createDataFrame(vectors[:300], SCHEMA)
    options = {"positives": 2, "negatives": 3, "low": 10, "high": 100}
    want = brute_force(vectors[:300], lambda i: i % 10 == 0, **options)
    assert set(mined(df, anchors_at_once=8, **options)) == want and want


def test_without_vectors_there_are_no_rows(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
    assert mined(spark.createDataFrame([(10, 1, [1.0], 1, "x")], SCHEMA)) == []


def test_bounds_hold_for_every_member_of_a_window():
    draw = np.random.default_rng(6)
    references = np.eye(3, 5)
    for spread in (0.01, 0.3, 3.0):
        window = np.round(256 * (draw.normal(size=5) + spread * draw.normal(size=(40, 5))))
        others = np.round(256 * draw.normal(size=(60, 5)))

        def angles(v):
            return np.arccos(np.clip(v @ references.T / np.linalg.norm(v, axis=1)[:, None], -1, 1)).astype(np.float32)

        norms, window_norms = np.linalg.norm(others, axis=1), np.linalg.norm(window, axis=1)
        lowest, highest = score_bounds(norms, angles(others), window_norms, angles(window))
        scores = others @ window.T
        assert (lowest[:, None] <= scores).all() and (scores <= highest[:, None]).all()
