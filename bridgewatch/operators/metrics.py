"""Evaluation of scored rows against their labels; attack is positive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import running_sum


def accuracy(scored: DataFrame) -> DataFrame:
    """Rows, correct predictions and their share."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """tn, fp, fn and tp with attack as the positive class."""
    y, p = F.col("label"), F.col("prediction")
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def _ratio(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted."""
    cm = confusion_matrix(scored)
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s0, s1 = tn + fp, fn + tp
    per = cm.select(
        p0.alias("p0"), r0.alias("r0"), _ratio(2 * p0 * r0, p0 + r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), _ratio(2 * p1 * r1, p1 + r1).alias("f1"), s1.alias("s1"),
    )
    n = F.col("s0") + F.col("s1")

    def weighted(a, b):
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    def row(name, p, r, f1, support):
        return F.struct(
            F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f1.alias("f1"),
            support.cast("double").alias("support"),
        )

    c = F.col
    rows = F.array(
        row("normal", c("p0"), c("r0"), c("f0"), c("s0")),
        row("attack", c("p1"), c("r1"), c("f1"), c("s1")),
        row("macro_avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, n),
        row("weighted_avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), n),
    )
    return per.select(F.inline(rows)).select(
        "class", "precision", "recall", "f1", F.col("support").cast("long").alias("support")
    )


def roc_auc(scored: DataFrame, score: str = "p_attack", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve: the share of (attack, normal) pairs
    ranked correctly, ties counting half.  Rows are reduced to counts per
    distinct score; the running count of normals below each score is summed
    by score buckets, so no task holds the whole ordering."""
    per_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    # Probabilities crowd near 0 and 1, so buckets are fine (2^20 of them);
    # their offsets are summed in spans of buckets, a dozen spans in all.
    bucket = F.floor(F.col("s") * 1048576)
    cum = running_sum(per_score, [], bucket, ["s"], F.col("neg"), "neg_upto")
    pairs = (F.col("neg_upto") - F.col("neg")) * F.col("pos") + F.col("neg") * F.col("pos") * 0.5
    out = cum.agg(
        F.sum(pairs.cast("double")).alias("good"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
    )
    return out.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("good") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
        F.coalesce("positives", F.lit(0).cast("long")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("long")).alias("negatives"),
    )
