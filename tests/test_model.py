"""The detector: scoring with fixed terms, the split, training quality and
storage as plain tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bridgewatch.constants import FEATURES
from bridgewatch.operators import datasets as DS
from bridgewatch.operators import metrics as ME
from bridgewatch.operators import model as MD
from bridgewatch.operators import training as TR
from bridgewatch.plans import detector as D
from bridgewatch.plans.detector import SMOKE_WINDOWS
from bridgewatch.sources.tables import read_table


def test_score_matches_formula(spark, sf_dir):
    det = MD.load_detector(read_table(spark, sf_dir, "model_terms"))
    rows = MD.score(MD.usable(read_table(spark, sf_dir, "labelled_windows")), det).limit(20).collect()
    for r in rows:
        z = [(float(r[f]) - m) / s for f, m, s in zip(FEATURES, det.means, det.scales)]
        m = det.intercept + sum(
            a * math.exp(-det.gamma * sum((zi - vi) ** 2 for zi, vi in zip(z, v))) for a, v in zip(det.alphas, det.landmarks)
        )
        assert r.margin == pytest.approx(m, rel=1e-9, abs=1e-12)
        p = 1 / (1 + math.exp(det.sigmoid_a * m + det.sigmoid_b))
        assert r.p_attack == pytest.approx(p) and r.prediction == int(m > 0)


def test_large_model_uses_same_formula(spark, sf_dir):
    det = MD.load_detector(read_table(spark, sf_dir, "model_terms"))
    big = MD.Detector(det.means, det.scales, det.landmarks * 6, [a / 6 for a in det.alphas] * 6, det.intercept,
                      det.gamma, det.sigmoid_a, det.sigmoid_b)
    lw = MD.usable(read_table(spark, sf_dir, "labelled_windows"))
    a = {r.row_id: r.margin for r in MD.score(lw, det).collect()}
    b = {r.row_id: r.margin for r in MD.score(lw, big).collect()}
    assert all(b[k] == pytest.approx(a[k], rel=1e-9, abs=1e-12) for k in a)


def test_null_feature_is_an_error(spark, sf_dir):
    det = MD.load_detector(read_table(spark, sf_dir, "model_terms"))
    scored = MD.score(read_table(spark, sf_dir, "labelled_windows"), det)
    bad = scored.where(F.col("error").isNotNull())
    assert bad.where(F.col("margin").isNotNull()).count() == 0
    assert bad.count() == read_table(spark, sf_dir, "labelled_windows").count() - MD.usable(
        read_table(spark, sf_dir, "labelled_windows")).count()


def test_split_is_exact_and_stable(spark, sf_dir):
    lw = read_table(spark, sf_dir, "labelled_windows")
    a = DS.stratified_split(lw).select("row_id", "label", "split")
    b = DS.stratified_split(lw.repartition(5)).select("row_id", "label", "split")
    assert a.exceptAll(b).count() == 0
    for r in a.groupBy("label").agg(F.count_if(F.col("split") == "test").alias("t"), F.count(F.lit(1)).alias("m")).collect():
        assert r.t == math.floor(0.2 * r.m + 0.5)
    folds = DS.folds(lw).groupBy("label", "fold").count().collect()
    sizes = {}
    for r in folds:
        sizes.setdefault(r.label, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in sizes.values())


def test_shuffle_is_a_permutation(spark, sf_dir):
    lw = read_table(spark, sf_dir, "labelled_windows")
    s = DS.shuffle_rows(lw)
    n = lw.count()
    assert s.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()[:] == (1, n, n)
    old = DS.shuffle_rows(lw.where(F.col("row_id") % 2 == 0)).select("row_id", F.col("position").alias("p_small"))
    joined = s.join(old, "row_id").orderBy("position").select("p_small").collect()
    assert [r.p_small for r in joined] == sorted(r.p_small for r in joined)


def test_roc_auc_exact_with_ties(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.5, 0)], "p_attack double, label int")
    r = ME.roc_auc(df).first()
    # pairs: 0.9 beats 3 normals; 0.5 ties two and beats one -> (3 + 1 + 1) / 6
    assert r.auc == pytest.approx(5 / 6) and (r.positives, r.negatives) == (2, 3)
    one = ME.roc_auc(df.where("label = 1")).first()
    assert one.auc is None


def test_training_quality_and_reference_windows(spark, sf_dir):
    lw = read_table(spark, sf_dir, "labelled_windows")
    split = DS.stratified_split(lw).cache()
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    fit = TR.fit_detector(train, calibration=test)
    scored = MD.score(test, fit.detector)
    assert ME.accuracy(scored).first()["accuracy"] >= 0.95
    assert ME.roc_auc(scored).first()["auc"] >= 0.97
    assert fit.detector.sigmoid_a < 0
    assert set(fit.support_vectors) == {0, 1}
    cases = spark.createDataFrame(
        [(n, *[float(x) for x in v]) for n, v in SMOKE_WINDOWS], ", ".join(["case string"] + [f"{f} double" for f in FEATURES])
    )
    got = {r.case: r.prediction for r in MD.score(cases, fit.detector).collect()}
    assert got["normal"] == 0 and got["ddos"] == 1 and got["bot_loop"] == 1
    terms = MD.detector_terms(spark, fit.detector)
    back = MD.load_detector(terms)
    a = {r.row_id: r.margin for r in MD.score(test, fit.detector).collect()}
    b = {r.row_id: r.margin for r in MD.score(test, back).collect()}
    assert a == b


def test_a_fit_takes_few_passes_over_the_rows(spark, sf_dir):
    train = DS.stratified_split(read_table(spark, sf_dir, "labelled_windows")).where("split = 'train'").cache()
    train.count()
    spark.sparkContext.setJobGroup("few-passes", "one fit")
    try:
        TR.fit_detector(train, sigmoid=(-1.0, 0.0))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-passes")) < 40


def test_steps_over_all_rows_do_not_depend_on_the_start(spark, sf_dir, monkeypatch):
    train = DS.stratified_split(read_table(spark, sf_dir, "labelled_windows")).where("split = 'train'").cache()
    whole = TR.fit_detector(train, sigmoid=(-1.0, 0.0)).detector
    monkeypatch.setattr(TR, "START_ROWS", 200)
    fit = TR.fit_detector(train, sigmoid=(-1.0, 0.0)).detector
    a, b = (train.select("row_id", MD.margin(d).alias("m")) for d in (whole, fit))
    off = a.join(b.withColumnRenamed("m", "other"), "row_id").agg(F.avg(F.abs(F.col("m") - F.col("other"))), F.avg(F.abs("m"))).first()
    assert off[0] < 0.02 * off[1]


def test_calibration_beats_the_class_share_on_held_out_rows(spark, sf_dir):
    terms = {r.term: r.value for r in D.calibrate(spark, sf_dir).collect()}
    assert terms["sigmoid_a"] < 0
    train, test = D._split(spark, sf_dir, 42)
    fit = TR.fit_detector(train, calibration=test)
    assert fit.detector.sigmoid_a == pytest.approx(terms["sigmoid_a"], rel=1e-6)
    assert fit.detector.sigmoid_b == pytest.approx(terms["sigmoid_b"], rel=1e-6, abs=1e-9)
    scored = MD.score(test, fit.detector)
    eps = 1e-15
    p = F.least(F.greatest(F.col("p_attack"), F.lit(eps)), F.lit(1 - eps))
    loss = -F.avg(F.when(F.col("label") == 1, F.log(p)).otherwise(F.log(1 - p)))
    share = scored.agg(F.avg("label")).first()[0]
    constant = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert scored.agg(loss).first()[0] < constant


def _two_clouds(spark, rows=3000):
    """Made-up labelled windows: two overlapping clouds of features."""
    label = (F.col("id") % 2).cast("int")
    features = [(F.randn(i) + 1.2 * label).alias(f) for i, f in enumerate(FEATURES)]
    return spark.range(0, rows, 1, 4).select(F.col("id").alias("row_id"), label.alias("label"), *features)


def test_fits_made_together_equal_fits_made_alone(spark):
    folded = DS.folds(_two_clouds(spark), 3).cache()
    together = TR.fit_detectors(folded, [0.2, 10.0], left_out=[1, 3])
    for fit, (fold, c) in zip(together, [(1, 0.2), (1, 10.0), (3, 0.2), (3, 10.0)], strict=True):
        alone = TR.fit_detector(folded.where(F.col("fold") != fold), c=c, sigmoid=(-1.0, 0.0))
        assert fit.detector.means == pytest.approx(alone.detector.means) and fit.support_vectors.keys() == {0, 1}
        both = folded.select(MD.margin(fit.detector).alias("a"), MD.margin(alone.detector).alias("b"))
        off = both.agg(F.avg(F.abs(F.col("a") - F.col("b"))), F.avg(F.abs("b"))).first()
        assert off[0] < 0.02 * off[1]


def test_passes_over_all_rows_do_not_grow_with_folds_or_penalties(spark, monkeypatch):
    folded = DS.folds(_two_clouds(spark)).cache()
    passes, plain = [], TR._within_reach
    monkeypatch.setattr(TR, "_within_reach", lambda rows, asked: passes.append(len(asked)) or plain(rows, asked))
    assert len(TR.fit_detectors(folded, [0.2, 10.0], left_out=range(1, 6))) == 10
    assert passes[0] == 10 and len(passes) <= 4
