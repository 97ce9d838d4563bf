"""The labelled training table: counts, means, repeatable shuffles and
exact stratified splits.

Randomness is a hash of (seed, row_id), so every result is the same on any
cluster and any partitioning.  Ranks within a label (there are only two
labels) use the bucketed rank helper, bucketed by the hash itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..constants import FEATURES
from .model import usable
from .ranking import row_rank

# Leading bits of the 64-bit shuffle hash that name a row's bucket: fine
# enough for a bucket to hold a few thousand rows of a table of billions.
HASH_BUCKET_BITS = 20


def shuffle_key(seed: int, salt: str = "shuffle") -> Column:
    """A 64-bit hash of (seed, salt, row_id): the repeatable random key of a row."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col("row_id"))


def _hash_bucket(h: Column) -> Column:
    return F.shiftright(h, 64 - HASH_BUCKET_BITS)


def shuffle_rows(labelled: DataFrame, seed: int = 42) -> DataFrame:
    """A repeatable permutation: position 1..n ordered by a hash of (seed,
    row_id).  Adding rows keeps the relative order of the old ones."""
    keyed = labelled.withColumn("_h", shuffle_key(seed))
    ranked = row_rank(keyed, [], _hash_bucket(F.col("_h")), ["_h", "row_id"], "position")
    return ranked.drop("_h")


def class_counts(labelled: DataFrame) -> DataFrame:
    """Rows per label and, under a null label, in total."""
    return labelled.rollup("label").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("label").cast("int"), "rows"
    )


def attack_type_counts(labelled: DataFrame) -> DataFrame:
    """Attack rows per attack type, ranked by count, ties by type name."""
    counts = labelled.where(F.col("label") == 1).groupBy("attack_type").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col("attack_type").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def class_feature_means(labelled: DataFrame) -> DataFrame:
    """Per feature, the mean over non-null values for each label, rounded
    half away from zero to 3 places; one aggregate pass, then unpivoted."""
    aggs = []
    for f in FEATURES:
        for lab in (0, 1):
            aggs.append(F.avg(F.when(F.col("label") == lab, F.col(f).cast("double"))).alias(f"{f}__{lab}"))
    wide = labelled.agg(*aggs)

    def r3(c):
        return F.round(F.col(c).cast("decimal(38,18)"), 3).cast("double")

    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"), F.lit(i).alias("position"),
                r3(f"{f}__0").alias("mean_normal"), r3(f"{f}__1").alias("mean_attack"),
            )
            for i, f in enumerate(FEATURES)
        ]
    )
    return wide.select(F.inline(rows)).select("feature", F.col("position").cast("int"), "mean_normal", "mean_attack")


def class_examples(labelled: DataFrame, seed: int = 42) -> DataFrame:
    """The first row of each label in the shuffled order."""
    s = shuffle_rows(labelled, seed)
    return s.groupBy("label").agg(F.min_by(F.struct("row_id", "attack_type", "position"), "position").alias("r")).select(
        F.col("label").cast("int"), "r.row_id", "r.attack_type", F.col("r.position").cast("long").alias("position")
    )


def assemble_features(labelled: DataFrame) -> DataFrame:
    """row_id, label and the 14 features as one ordered array (nulls kept)."""
    return labelled.select("row_id", "label", F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"))


def stratified_split(labelled: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Usable rows with split train or test; per label exactly
    round(test_share * m) half up rows are test, chosen by hash rank.
    ``fold`` (0-based) deals each label's rows round-robin in hash order for
    stratified k-fold use."""
    u = usable(labelled).withColumn("_h", shuffle_key(seed, "split"))
    ranked = row_rank(u, ["label"], _hash_bucket(F.col("_h")), ["_h", "row_id"], "_k")
    sizes = u.groupBy("label").agg(F.count(F.lit(1)).alias("_m"))
    j = ranked.join(F.broadcast(sizes), "label")
    n_test = F.floor(F.col("_m") * F.lit(float(test_share)) + F.lit(0.5))
    return j.withColumn("split", F.when(F.col("_k") <= n_test, "test").otherwise("train")).withColumn(
        "fold_rank", F.col("_k")
    ).drop("_h", "_k", "_m")


def folds(labelled: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Usable rows with a stratified fold number 1..k."""
    s = stratified_split(labelled, 0.2, seed)
    return s.withColumn("fold", (F.pmod(F.col("fold_rank") - 1, F.lit(int(k))) + 1).cast("int"))


def fit_scaler(train: DataFrame) -> tuple[list[float], list[float]]:
    """Mean and population deviation of each feature over ``train`` (a
    deviation of 0 becomes 1).  One aggregate; 28 numbers reach the driver."""
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    means = [float(row[f"m_{f}"]) if row[f"m_{f}"] is not None else 0.0 for f in FEATURES]
    scales = []
    for f in FEATURES:
        s = row[f"s_{f}"]
        scales.append(1.0 if s is None or s == 0 else float(s))
    return means, scales


def scaler_table(spark, means, scales) -> DataFrame:
    """The fitted scaler as a table: feature, position, mean, scale."""
    return spark.createDataFrame(
        [(f, i, float(m), float(s)) for i, (f, m, s) in enumerate(zip(FEATURES, means, scales))],
        "feature string, position int, mean double, scale double",
    )


def standardize(df: DataFrame, means, scales) -> DataFrame:
    """Add ``z``: the standardised features in model order."""
    z = [(F.col(f).cast("double") - F.lit(m)) / F.lit(s) for f, m, s in zip(FEATURES, means, scales)]
    return df.withColumn("z", F.array(*z))
