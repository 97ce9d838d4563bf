"""Whole training jobs: what they store, their laws and held-out quality."""

from __future__ import annotations

import math

import pytest

from bridgewatch.operators import metrics as ME
from bridgewatch.operators import model as MD
from bridgewatch.plans import detector
from bridgewatch.plans.common import tables
from bridgewatch.sources.store import RunStore


@pytest.fixture(scope="module")
def usable_rows(spark, sf_dir):
    return MD.usable(tables(spark, sf_dir).labelled_windows).count()


def test_cross_validation_covers_every_row_once(spark, sf_dir, usable_rows):
    got = {r.fold: r for r in detector.cross_validate(spark, sf_dir).collect()}
    folds = [got.pop(str(i)) for i in range(1, 6)]
    assert sum(r.test_rows for r in folds) == usable_rows and max(r.test_rows for r in folds) - min(r.test_rows for r in folds) <= 2
    mean = sum(r.accuracy for r in folds) / 5
    assert mean >= 0.95 and got["mean"].accuracy == pytest.approx(mean)
    assert got["std"].accuracy == pytest.approx(math.sqrt(sum((r.accuracy - mean) ** 2 for r in folds) / 5))


def test_final_fit_knows_the_reference_windows(spark, sf_dir):
    got = {r.case: r for r in detector.fit_final(spark, sf_dir).collect()}
    assert got["normal"].prediction == 0 and got["ddos"].prediction == got["bot_loop"].prediction == 1
    assert all(0.5 <= r.confidence <= 1 for r in got.values())


def test_trained_detector_holds_out_a_fifth(spark, sf_dir, usable_rows):
    got = {r.metric: r.value for r in detector.train_detector(spark, sf_dir, k=2).collect()}
    assert got["accuracy"] >= 0.95 and got["roc_auc"] >= 0.97
    assert got["test_rows"] + got["train_rows"] == usable_rows and abs(got["test_rows"] - usable_rows / 5) <= 2


def test_the_best_detector_is_stored(spark, sf_dir):
    store = RunStore(spark, "select-test")
    rows = detector.select_detector(spark, sf_dir, store=store).collect()
    assert [r.model for r in rows] == ["current", "fit_0.08", "fit_0.2", "fit_1", "fit_10"]
    for r in rows:
        assert r.accuracy == pytest.approx(1 - (r.false_alarms + r.missed_attacks) / r.test_rows)
        assert 0 <= r.live_attacks <= r.live_windows == rows[0].live_windows > 0
    assert rows[2].accuracy >= 0.95
    chosen = [r for r in rows if r.chosen]
    assert chosen == [max(rows, key=lambda r: r.accuracy)]
    _, test = detector._split(spark, sf_dir)
    again = ME.accuracy(MD.score(test, detector.load_stored_detector(store))).first()
    assert again["accuracy"] == pytest.approx(chosen[0].accuracy)
