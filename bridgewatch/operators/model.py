"""The traffic detector: a radial-kernel soft-margin classifier.

A fitted detector is a handful of numbers -- feature means and scales,
landmark points with weights, an intercept, the kernel width and two
sigmoid terms -- kept as a small parameter table.  Scoring is one column
expression; its margin is worked out by NumPy over Arrow batches, landmark by
landmark, which takes a small part of the time of Spark's array functions:

    z_i    = (x_i - mean_i) / scale_i
    margin = intercept + sum_j alpha_j * exp(-gamma * ||z - landmark_j||^2)
    p      = 1 / (1 + exp(sigmoid_a * margin + sigmoid_b))
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import FEATURES
from ..schemas import MODEL_TERMS


@dataclass
class Detector:
    means: list[float]
    scales: list[float]
    landmarks: list[list[float]]
    alphas: list[float]
    intercept: float
    gamma: float
    sigmoid_a: float
    sigmoid_b: float
    features: tuple[str, ...] = field(default=FEATURES)


def load_detector(terms: DataFrame) -> Detector:
    """Read a parameter table into a detector.  The table is bounded by the
    number of landmarks, never by the data, so it is fetched once."""
    rows = terms.dropDuplicates(["kind", "position"]).collect()
    by_kind: dict[str, dict[int, object]] = {}
    for r in rows:
        by_kind.setdefault(r["kind"], {})[int(r["position"])] = r
    n = len(FEATURES)
    means = [float(by_kind["mean"][i]["value"]) for i in range(n)]
    scales = [float(by_kind["scale"][i]["value"]) for i in range(n)]
    marks = sorted(by_kind.get("landmark", {}).items())
    return Detector(
        means=means,
        scales=scales,
        landmarks=[[float(v) for v in r["vector"]] for _, r in marks],
        alphas=[float(r["value"]) for _, r in marks],
        intercept=float(by_kind["intercept"][0]["value"]),
        gamma=float(by_kind["gamma"][0]["value"]),
        sigmoid_a=float(by_kind["sigmoid_a"][0]["value"]),
        sigmoid_b=float(by_kind["sigmoid_b"][0]["value"]),
    )


def detector_terms(spark: SparkSession, d: Detector) -> DataFrame:
    """The detector as a parameter table in the model_terms layout."""
    rows = []
    rows += [("mean", i, float(v), None) for i, v in enumerate(d.means)]
    rows += [("scale", i, float(v), None) for i, v in enumerate(d.scales)]
    rows += [("landmark", j, float(a), [float(x) for x in v]) for j, (a, v) in enumerate(zip(d.alphas, d.landmarks))]
    rows += [
        ("intercept", 0, float(d.intercept), None),
        ("gamma", 0, float(d.gamma), None),
        ("sigmoid_a", 0, float(d.sigmoid_a), None),
        ("sigmoid_b", 0, float(d.sigmoid_b), None),
    ]
    return spark.createDataFrame(rows, MODEL_TERMS)


def standardized(d: Detector, cols=None) -> list[Column]:
    """The features as standardised column expressions, in model order."""
    cols = cols or list(d.features)
    return [
        (F.col(c).cast("double") - F.lit(m)) / F.lit(s if s != 0 else 1.0)
        for c, m, s in zip(cols, d.means, d.scales)
    ]


def vectors(column: pa.ListArray) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix, a row each; null is NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def margin(d: Detector, cols=None) -> Column:
    """The decision value as one column expression; null if any feature is
    null."""
    marks, alphas = np.array(d.landmarks, dtype=float), np.array(d.alphas, dtype=float)

    def decide(z: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(vectors(z).T)
        total = np.full(len(z), float(d.intercept))
        for mark, alpha in zip(marks, alphas):
            away = columns - mark[:, None]
            total += alpha * np.exp(-float(d.gamma) * np.einsum("ij,ij->j", away, away))
        return pa.array(total)

    z = standardized(d, cols)
    known = F.lit(True)
    for value in z:
        known = known & value.isNotNull()
    return F.when(known, F.arrow_udf(decide, "double")(F.array(*z)))


def probability(d: Detector, m: Column) -> Column:
    """Attack probability of a margin under the fitted sigmoid."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(float(d.sigmoid_a)) * m + F.lit(float(d.sigmoid_b))))


def score(df: DataFrame, d: Detector, cols=None) -> DataFrame:
    """Add margin, p_attack, prediction, verdict, confidence and error.  A
    row with a null feature is not scored and carries error null_feature."""
    cols = cols or list(d.features)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    m = F.when(~any_null, margin(d, cols))
    out = df.withColumn("margin", m).withColumn("p_attack", probability(d, F.col("margin")))
    pred = F.when(F.col("margin").isNotNull(), F.when(F.col("margin") > 0, 1).otherwise(0))
    return (
        out.withColumn("prediction", pred.cast("int"))
        .withColumn("verdict", F.when(F.col("prediction") == 1, "ATTACK").when(F.col("prediction") == 0, "NORMAL"))
        .withColumn("confidence", F.greatest(F.col("p_attack"), 1 - F.col("p_attack")))
        .withColumn("error", F.when(any_null, F.lit("null_feature")))
    )


def usable(labelled: DataFrame) -> DataFrame:
    """Rows whose 14 features are all present."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return labelled.where(cond)
