"""Detector jobs: the labelled table, scoring with the stored model,
evaluation, training, cross-validation and model storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import FEATURES
from ..operators import datasets as DS
from ..operators import drift as DR
from ..operators import features as FT
from ..operators import metrics as ME
from ..operators import model as MD
from ..operators import training as TR
from ..schemas import LABELLED_WINDOWS, MODEL_TERMS
from ..sources.store import RunStore
from .common import clean_transfers, tables

# Four hand-written windows, in model feature order, used to smoke-test a
# freshly fitted detector: one quiet window and three attack shapes.
SMOKE_WINDOWS = [
    ("normal", [18, 14, 12, 13, 0.30, 2, 2.1, 3.5, 0.15, 0.08, 3.2, 0.0, 1.0, -2.0]),
    ("ddos", [3200, 2, 1, 2, 53.3, 400, 0.0001, 0.002, 0.95, 0.98, 0.1, -0.5, 0.8, 3180]),
    ("sybil", [300, 180, 1, 180, 5.0, 20, 0.02, 0.04, 0.06, 0.97, 4.8, 0.3, 0.9, 275]),
    ("bot_loop", [200, 4, 4, 4, 3.3, 10, 0.298, 0.006, 0.42, 0.96, 1.1, 0.7, 0.7, 175]),
]


# Penalties (C) to compare when the detector is retrained, from a soft margin to a hard one.
PENALTIES = (0.08, 0.2, 1.0, 10.0)


def _labelled(spark, data_dir):
    return tables(spark, data_dir).labelled_windows


def _stored(spark, data_dir):
    return MD.load_detector(tables(spark, data_dir).model_terms)


def _scored_usable(spark, data_dir):
    return MD.score(MD.usable(_labelled(spark, data_dir)), _stored(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live origin windows against the normal training windows, per feature,
    to tell when the detector needs retraining."""
    store = RunStore(spark, "feature_drift")
    live = FT.window_features(FT.origin(clean_transfers(spark, data_dir)))
    store.write(live, "live_windows")
    return DR.feature_drift(store.read("live_windows", live.schema), _labelled(spark, data_dir).where("label = 0"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per label and in total."""
    return DS.class_counts(_labelled(spark, data_dir))


def attack_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack rows per attack type, most frequent first."""
    return DS.attack_type_counts(_labelled(spark, data_dir))


def class_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, its mean for normal and for attack rows."""
    return DS.class_feature_means(_labelled(spark, data_dir))


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable permutation of the labelled rows."""
    return DS.shuffle_rows(_labelled(spark, data_dir), seed).select("row_id", "position")


def class_examples(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The first row of each label in shuffled order."""
    return DS.class_examples(_labelled(spark, data_dir), seed)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 model inputs of each labelled row as one array."""
    return DS.assemble_features(_labelled(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact repeatable train/test split within each label."""
    return DS.stratified_split(_labelled(spark, data_dir), test_share, seed).select("row_id", "label", "split")


def standardize(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit the scaler on the training split, write it, and standardise
    every usable row."""
    split = DS.stratified_split(_labelled(spark, data_dir), 0.2, seed)
    means, scales = DS.fit_scaler(split.where(F.col("split") == "train"))
    store = RunStore(spark, "standardize")
    store.write(DS.scaler_table(spark, means, scales), "scaler")
    return DS.standardize(split, means, scales).select("row_id", "split", "z")


def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled row with the stored model; rows that cannot be
    scored are also written to an error table."""
    scored = MD.score(_labelled(spark, data_dir), _stored(spark, data_dir))
    store = RunStore(spark, "score_windows")
    store.write(scored.where(F.col("error").isNotNull()).select("row_id", "error"), "score_errors")
    return scored.select("row_id", "margin", "p_attack", "prediction", "verdict", "confidence")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the stored model on the usable labelled rows."""
    return ME.accuracy(_scored_usable(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the stored model on the usable labelled rows."""
    return ME.confusion_matrix(_scored_usable(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the stored model."""
    return ME.classification_report(_scored_usable(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the stored model on the usable labelled rows."""
    return ME.roc_auc(_scored_usable(spark, data_dir))


def save_detector(store: RunStore, spark: SparkSession, detector: MD.Detector, name: str = "model_terms") -> str:
    """Store the scaler and classifier as a plain parameter table."""
    return store.write(MD.detector_terms(spark, detector), name)


def load_stored_detector(store: RunStore, name: str = "model_terms") -> MD.Detector:
    """The detector stored in the run folder."""
    return MD.load_detector(store.read(name, MODEL_TERMS))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored model, load it back, and score the labelled rows
    with the loaded copy."""
    store = RunStore(spark, "model_roundtrip")
    save_detector(store, spark, _stored(spark, data_dir))
    loaded = load_stored_detector(store)
    return MD.score(_labelled(spark, data_dir), loaded).select("row_id", "margin", "p_attack")


def _split(spark, data_dir, seed=42):
    s = DS.stratified_split(_labelled(spark, data_dir), 0.2, seed)
    store = RunStore(spark, "split")
    store.write(s, "split")
    s = store.read("split")
    return s.where(F.col("split") == "train"), s.where(F.col("split") == "test")


def train_classifier(spark: SparkSession, data_dir: str, c: float = TR.DEFAULT_C, seed: int = 42) -> DataFrame:
    """Fit the detector on the training split and return its terms; support
    vector counts per class are written next to them."""
    train, test = _split(spark, data_dir, seed)
    fit = TR.fit_detector(train, c=c, seed=seed, calibration=test)
    store = RunStore(spark, "train_classifier")
    save_detector(store, spark, fit.detector)
    store.write(_support_table(spark, fit), "support_vectors")
    return store.read("model_terms", MODEL_TERMS)


def _support_table(spark, fit: TR.Fit) -> DataFrame:
    rows = [(int(k), int(v)) for k, v in sorted((fit.support_vectors or {}).items())]
    return spark.createDataFrame(rows, "label int, support_vectors bigint")


def calibrate(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit the sigmoid on held-out margins of a detector fitted on the
    training split."""
    train, test = _split(spark, data_dir, seed)
    fit = TR.fit_detector(train, seed=seed, calibration=test)
    a, b = fit.detector.sigmoid_a, fit.detector.sigmoid_b
    return spark.createDataFrame([("sigmoid_a", float(a)), ("sigmoid_b", float(b))], "term string, value double")


def _metric_rows(scored: DataFrame, n_train: int) -> list[tuple[str, float]]:
    cm = ME.confusion_matrix(scored).first()
    auc = ME.roc_auc(scored).first()["auc"]
    tn, fp, fn, tp = (int(cm[k]) for k in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    return [
        ("accuracy", (tp + tn) / total if total else None),
        ("precision_attack", tp / (tp + fp) if tp + fp else 0.0),
        ("recall_attack", tp / (tp + fn) if tp + fn else 0.0),
        ("roc_auc", auc),
        ("test_rows", float(total)),
        ("train_rows", float(n_train)),
    ]


def cross_validation(labelled: DataFrame, k: int = 5, seed: int = 42, c: float = TR.DEFAULT_C) -> list[tuple[str, int, float]]:
    """Stratified k-fold accuracy, the scaler and classifier fitted inside
    each fold on the other folds only."""
    folded = DS.folds(labelled, k, seed).select("row_id", "label", "fold", *FEATURES).cache()
    out = []
    # Accuracy only needs the side of the margin, not a probability, so the fits are not calibrated.
    for f, fit in enumerate(TR.fit_detectors(folded, [c], left_out=range(1, k + 1), seed=seed), 1):
        acc = ME.accuracy(MD.score(folded.where(F.col("fold") == f), fit.detector)).first()
        out.append((str(f), int(acc["rows"]), float(acc["accuracy"]) if acc["accuracy"] is not None else None))
    folded.unpersist()
    return out


def _cv_frame(spark, rows):
    accs = [a for _, _, a in rows if a is not None]
    mean = sum(accs) / len(accs) if accs else None
    std = (sum((a - mean) ** 2 for a in accs) / len(accs)) ** 0.5 if accs else None
    total = sum(n for _, n, _ in rows)
    full = rows + [("mean", total, mean), ("std", total, std)]
    return spark.createDataFrame(full, "fold string, test_rows bigint, accuracy double")


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Stratified k-fold accuracies with their mean and deviation."""
    return _cv_frame(spark, cross_validation(_labelled(spark, data_dir), k, seed))


def train_detector(spark: SparkSession, data_dir: str, c: float = TR.DEFAULT_C, seed: int = 42, k: int = 5) -> DataFrame:
    """Split, scale, fit and calibrate; store the model, the support vector
    counts and the k-fold accuracies; return held-out metrics."""
    train, test = _split(spark, data_dir, seed)
    fit = TR.fit_detector(train, c=c, seed=seed, calibration=test)
    store = RunStore(spark, "train_detector")
    save_detector(store, spark, fit.detector)
    store.write(_support_table(spark, fit), "support_vectors")
    store.write(_cv_frame(spark, cross_validation(_labelled(spark, data_dir), k, seed, c)), "cross_validation")
    scored = MD.score(test, load_stored_detector(store))
    rows = _metric_rows(scored, train.count())
    return spark.createDataFrame(rows, "metric string, value double")


def select_detector(
    spark: SparkSession, data_dir: str, penalties: Sequence[float] = PENALTIES, seed: int = 42, store: RunStore | None = None
) -> DataFrame:
    """Retrain with each penalty, compare the fits with the model in use on
    the same held-out rows and on live windows, and store the best one as
    ``model_terms``.  On a tie the model in use stays, then the smallest
    penalty wins."""
    store = store or RunStore(spark, "select_detector")
    train, test = _split(spark, data_dir, seed)
    store.write(FT.window_features(FT.origin(clean_transfers(spark, data_dir))), "live")
    live = store.read("live")
    detectors = {"current": _stored(spark, data_dir)}
    train = train.select("row_id", "label", *FEATURES).cache()
    for c, fit in zip(sorted(penalties), TR.fit_detectors(train, sorted(penalties), seed=seed)):
        fit.detector.sigmoid_a, fit.detector.sigmoid_b = TR.calibrate_detector(fit.detector, test)
        detectors[f"fit_{c:g}"] = fit.detector
    train.unpersist()

    compared = []
    for name, detector in detectors.items():
        held_out = ME.confusion_matrix(MD.score(test, detector)).first()
        traffic = MD.score(live, detector).agg(F.count(F.lit(1)), F.count_if(F.col("prediction") == 1)).first()
        rows = sum(held_out[k] for k in ("tn", "fp", "fn", "tp"))
        right = held_out["tn"] + held_out["tp"]
        compared.append((name, rows, right / rows if rows else None, held_out["fp"], held_out["fn"], *traffic))
    best = max(compared, key=lambda row: row[2] or 0.0)[0]
    save_detector(store, spark, detectors[best])
    return spark.createDataFrame(
        [(*row, row[0] == best) for row in compared],
        "model string, test_rows long, accuracy double, false_alarms long, missed_attacks long, live_windows long, "
        "live_attacks long, chosen boolean",
    )


def fit_final(spark: SparkSession, data_dir: str, c: float = TR.DEFAULT_C, seed: int = 42) -> DataFrame:
    """Refit on all usable rows (sigmoid from held-out margins of a
    split-trained fit), store the model, and score the smoke-test windows."""
    labelled = _labelled(spark, data_dir)
    train, test = _split(spark, data_dir, seed)
    held = TR.fit_detector(train, c=c, seed=seed, calibration=test)
    full = TR.fit_detector(MD.usable(labelled), c=c, seed=seed, sigmoid=(held.detector.sigmoid_a, held.detector.sigmoid_b))
    store = RunStore(spark, "fit_final")
    save_detector(store, spark, full.detector)
    cases = spark.createDataFrame(
        [(name, *[float(v) for v in vec]) for name, vec in SMOKE_WINDOWS],
        ", ".join(["case string"] + [f"{f} double" for f in FEATURES]),
    )
    scored = MD.score(cases, load_stored_detector(store))
    return scored.select("case", "prediction", "confidence")


def write_training_csv(df: DataFrame, path: str) -> None:
    """The labelled table as CSV text: one header line, no index column,
    nulls as empty fields."""
    df.select(*LABELLED_WINDOWS.fieldNames()).write.mode("errorifexists").option("header", True).option(
        "nullValue", ""
    ).csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """The labelled table read back from CSV with its declared types."""
    return spark.read.schema(LABELLED_WINDOWS).option("header", True).option("nullValue", "").csv(path)


def training_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table written as CSV and read back."""
    store = RunStore(spark, "training_csv")
    path = store.path("labelled_windows_csv")
    write_training_csv(_labelled(spark, data_dir), path)
    return read_training_csv(spark, path)
