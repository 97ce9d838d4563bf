"""Reports, examples and scaling of the labelled windows against plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from bridgewatch.constants import FEATURES
from bridgewatch.operators import metrics as ME
from bridgewatch.plans import detector
from bridgewatch.plans.common import tables


@pytest.mark.parametrize("pairs", [[(0, 0)] * 5 + [(0, 1)] * 2 + [(1, 0)] * 3 + [(1, 1)] * 7, [(0, 0)] * 4, [(1, 0)] * 2 + [(0, 0)]])
def test_classification_report(spark, pairs):
    got = {r["class"]: tuple(r)[1:] for r in ME.classification_report(spark.createDataFrame(pairs, "label int, prediction int")).collect()}

    def share(a, b):
        return a / b if b else 0.0

    want = {}
    for label, name in enumerate(("normal", "attack")):
        right = pairs.count((label, label))
        precision = share(right, sum(p == label for _, p in pairs))
        recall = share(right, sum(y == label for y, _ in pairs))
        want[name] = (precision, recall, share(2 * precision * recall, precision + recall), sum(y == label for y, _ in pairs))
    by_class = np.array(list(want.values()))
    want["macro_avg"] = (*by_class[:, :3].mean(axis=0), len(pairs))
    want["weighted_avg"] = (*(by_class[:, :3] * by_class[:, 3:]).sum(axis=0) / len(pairs), len(pairs))
    assert set(got) == set(want)
    for name, values in want.items():
        assert got[name] == pytest.approx(tuple(values)), name


def test_examples_are_the_first_of_their_label(spark, small_dir):
    shuffled = sorted(detector.shuffle_rows(spark, small_dir).collect(), key=lambda r: r["position"])
    labels = {r.row_id: (r.label, r.attack_type) for r in tables(spark, small_dir).labelled_windows.collect()}
    first = {}
    for row in shuffled:
        first.setdefault(labels[row["row_id"]][0], (row["row_id"], labels[row["row_id"]][1], row["position"]))
    got = {r["label"]: (r["row_id"], r["attack_type"], r["position"]) for r in detector.class_examples(spark, small_dir).collect()}
    assert got == first and len(got) == 2


def test_scaling_is_fitted_on_training_rows_alone(spark, small_dir):
    rows = {r.row_id: [r[f] for f in FEATURES] for r in tables(spark, small_dir).labelled_windows.collect()}
    rows = {i: np.array(v, float) for i, v in rows.items() if None not in v}
    got = {r["row_id"]: r for r in detector.standardize(spark, small_dir).collect()}
    assert set(got) == set(rows)
    training = np.array([rows[i] for i, r in got.items() if r["split"] == "train"])
    scale = training.std(axis=0)
    for i, r in got.items():
        assert r["z"] == pytest.approx((rows[i] - training.mean(axis=0)) / np.where(scale == 0, 1, scale), abs=1e-6)
