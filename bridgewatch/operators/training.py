"""Fitting the radial-kernel detector on a cluster.

MLlib has no kernel machine, so the kernel is approximated with the
Nystroem method (Williams and Seeger, 2001): a few hundred landmark rows are
picked by hash, and the margin is sought among weighted sums of the kernel
values against them, ``margin = b + sum_j alpha_j * exp(-gamma*||z - l_j||^2)``,
which is exactly the stored detector form.  The soft-margin objective (hinge
loss with L2 penalty ``1/(C*n)`` on the whitened weights) is minimised by
Newton steps in the primal (Chapelle, 2007) on a hinge with a slightly
rounded corner.  The steps start from the solution for some thousand rows and only
go over rows near the margin, as the others have no loss; a pass over all rows then
looks for loss that was missed, and the steps go on until there is none.  Several
fits, one for each fold or penalty, share these passes.  Probabilities come from
Platt scaling: a one-feature logistic regression of the label on held-out
margins.

Only values of bounded size reach the driver: 28 scaler numbers, the landmark
and starting rows, and each pass's sums of the first and second derivatives.  The
kernel values are worked out anew in each pass, so the wide rows are never stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import FEATURES
from .datasets import fit_scaler
from .model import Detector, margin, vectors

DEFAULT_C = 0.2
DEFAULT_LANDMARKS = 128

# Rows, picked by hash, from whose solution the steps over all rows start.
START_ROWS = 10_000

# Widths of the hinge's rounded corner: the start goes through all of them, the
# steps over all rows keep the last.  A solution is reached when a step would gain
# less than this share of the objective.
CORNERS = (1.0, 0.3, 0.1, 0.03, 0.01)
ENOUGH = 1e-4

# Signed margin below which a row takes part in the steps; from 1 on it has no loss.
REACH = 1.5

# Rows whose kernel values a task works out at a time; they fit into a core's cache.
BLOCK_ROWS = 500


@dataclass
class Fit:
    detector: Detector
    support_vectors: dict[int, int] | None = None


@dataclass
class _Space:
    """What one training set, all rows but those of the fold ``left_out``, makes of a
    row: standardised features and their kernel values against the landmarks."""

    left_out: int | None
    means: np.ndarray
    scales: np.ndarray
    marks: np.ndarray
    gamma: float

    def values(self, x: np.ndarray) -> np.ndarray:
        """Per row of features, a kernel value for each landmark and a 1 for the intercept."""
        z = (x - self.means) / self.scales
        out = np.ones((len(z), len(self.marks) + 1))
        out[:, :-1] = _kernel(z, self.marks, self.gamma)
        return out


def _landmarks(train: DataFrame, count: int, seed: int) -> np.ndarray:
    """Features of ``count`` training rows, half from each label, of smallest hash."""
    per = max(1, count // 2)
    h = F.xxhash64(F.lit(int(seed)), F.lit("landmark"), F.col("row_id"))
    picks = None
    for lab in (0, 1):
        top = train.where(F.col("label") == lab).withColumn("_h", h).orderBy("_h", "row_id").limit(per).select("x")
        picks = top if picks is None else picks.unionByName(top)
    return np.asarray([r["x"] for r in picks.collect()], dtype=float).reshape(-1, len(FEATURES))


def _kernel(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.exp(-gamma * np.maximum(d2, 0.0))


def _whitening(marks: np.ndarray, gamma: float) -> np.ndarray:
    k = _kernel(marks, marks, gamma)
    vals, vecs = np.linalg.eigh(k)
    keep = vals > max(vals.max(), 1e-12) * 1e-10
    inv_sqrt = np.zeros_like(vals)
    inv_sqrt[keep] = 1.0 / np.sqrt(vals[keep])
    return (vecs * inv_sqrt) @ vecs.T


# Leading entries of loss sums: rows and support vectors of each side, and the loss.
_HEAD = 5


def _losses(k: np.ndarray, y: np.ndarray, terms: np.ndarray, corner: float) -> np.ndarray:
    """Over rows of kernel values ``k`` and sides ``y`` (-1 or 1): the rows of either
    side, those with a signed margin of at most 1, and the sum of the rounded hinge
    loss.  ``terms`` are a weight for each landmark and the intercept."""
    short = (1.0 - y * (k @ terms)) / corner
    attack, support = y > 0, short >= 0
    counts = [(~attack).sum(), attack.sum(), (support & ~attack).sum(), (support & attack).sum()]
    return np.array([*counts, corner * np.logaddexp(0.0, short).sum()], dtype=float)


def _loss_sums(k: np.ndarray, y: np.ndarray, terms: np.ndarray, corner: float) -> np.ndarray:
    """``_losses`` and the first and second derivatives of the loss by ``terms``."""
    share = 0.5 + 0.5 * np.tanh((1.0 - y * (k @ terms)) / corner / 2.0)
    weight = share * (1.0 - share) / corner
    bent = weight > 1e-12
    curve = (k[bent] * weight[bent, None]).T @ k[bent]
    return np.concatenate([_losses(k, y, terms, corner), -(y * share) @ k, curve.ravel()])


def _evaluate(batch: pa.RecordBatch, asked: list[tuple[_Space, np.ndarray]]):
    """Block by block of a batch (x, y, fold), for each pair of a space and terms: its
    position, the rows that the space is trained on, their kernel values and sides.
    Neighbours of the same space share the kernel values."""
    x, y, fold = vectors(batch.column("x")), batch.column("y").to_numpy(), batch.column("fold").to_numpy()
    for start in range(0, len(x), BLOCK_ROWS):
        space = None
        for i, (wanted, _) in enumerate(asked):
            if wanted is not space:
                space = wanted
                rows = start + np.flatnonzero(fold[start : start + BLOCK_ROWS] != space.left_out)
                k = space.values(x[rows])
            yield i, rows, k, y[rows]


def _sums_over(rows: DataFrame, asked: list[tuple[_Space, np.ndarray]], measure) -> list[np.ndarray]:
    """The sums that ``measure`` (``_losses`` or ``_loss_sums``) takes over a table of
    rows (x, y, fold), for each pair of a space and terms, in one pass."""
    nothing = [measure(np.ones((0, len(terms))), np.ones(0), terms, CORNERS[-1]) for _, terms in asked]

    def add_up(batches):
        totals = [zeros.copy() for zeros in nothing]
        for batch in batches:
            for i, _, k, y in _evaluate(batch, asked):
                totals[i] += measure(k, y, asked[i][1], CORNERS[-1])
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate(totals).tobytes()]})

    parts = rows.mapInArrow(add_up, "sums binary").rdd
    total = parts.map(lambda part: np.frombuffer(part.sums)).treeReduce(np.add)
    return np.split(total, np.cumsum([len(zeros) for zeros in nothing])[:-1])


def _within_reach(rows: DataFrame, asked: list[tuple[_Space, np.ndarray]]) -> DataFrame:
    """The rows (x, y, fold) whose signed margin under any of the terms is below ``REACH``."""

    def pick(batches):
        for batch in batches:
            near = np.zeros(len(batch), dtype=bool)
            for i, own, k, y in _evaluate(batch, asked):
                near[own] |= y * (k @ asked[i][1]) < REACH
            yield batch.filter(pa.array(near))

    return rows.mapInArrow(pick, rows.schema)


def _newton(w: np.ndarray, basis: np.ndarray, penalty: np.ndarray, count: int, max_iter: int):
    """Search from the weights ``w`` for those of least loss, as a mean over ``count``
    rows, plus penalty.  Yields terms, ``basis @ w``, and is sent their loss sums;
    returns the weights found and their loss."""

    def objective(w: np.ndarray):
        sums = yield basis @ w
        loss, rest = sums[_HEAD - 1] / count, sums[_HEAD:] / count
        slope, curve = rest[: len(w)], rest[len(w) :].reshape(len(w), len(w))
        return (
            loss + 0.5 * (penalty * w * w).sum(),
            basis.T @ slope + penalty * w,
            basis.T @ curve @ basis + np.diag(penalty + 1e-10),
            loss,
        )

    value, slope, curve, loss = yield from objective(w)
    for _ in range(max_iter):
        step = -np.linalg.solve(curve, slope)
        gain = -slope @ step
        if gain <= ENOUGH * value:
            break
        part = 1.0
        trial = yield from objective(w + step)
        while trial[0] > value - 1e-4 * part * gain and part > 1e-3:
            part /= 3.0
            trial = yield from objective(w + part * step)
        if trial[0] >= value:
            break
        w, (value, slope, curve, loss) = w + part * step, trial
    return w, loss


def _search(searches: list, sums_of) -> list:
    """What the ``searches`` return.  They go on side by side: ``sums_of`` gets the
    terms that each unfinished one asks for, by its position, and gives their sums."""
    found = [None] * len(searches)
    asked = {i: next(search) for i, search in enumerate(searches)}
    while asked:
        for i, sums in zip(list(asked), sums_of(asked)):
            try:
                asked[i] = searches[i].send(sums)
            except StopIteration as end:
                found[i] = end.value
                del asked[i]
    return found


@dataclass
class _Problem:
    """One fit: its space, whitened basis, penalty and number of rows, and the best weights so far."""

    space: _Space
    basis: np.ndarray
    penalty: np.ndarray
    count: int
    w: np.ndarray
    support: dict[int, int] | None = None

    def terms(self) -> np.ndarray:
        return self.basis @ self.w


def _solve(rows: DataFrame, problems: list[_Problem], max_iter: int) -> None:
    """Bring the weights of all ``problems`` to their least objective over ``rows``.

    A row well beyond its margin has no loss, so the steps only go over rows within
    reach of it.  Then one pass over all rows looks for loss that the steps did not
    see; where there is some, they go on with the rows near the new margin as well.
    """
    left, seen = problems, []
    while left:
        seen = [(p.space, terms) for p in left for terms in [*(t for s, t in seen if s is p.space), p.terms()]]
        near = _within_reach(rows, seen).cache()
        found = _search(
            [_newton(p.w, p.basis, p.penalty, p.count, max_iter) for p in left],
            lambda asked: _sums_over(near, [(left[i].space, terms) for i, terms in asked.items()], _loss_sums),
        )
        near.unpersist()
        for p, (w, _) in zip(left, found):
            p.w = w
        unseen = []
        for p, (_, loss), sums in zip(left, found, _sums_over(rows, [(p.space, p.terms()) for p in left], _losses)):
            p.support = {label: int(sums[2 + label]) for label in (0, 1) if sums[label]}
            whole = sums[_HEAD - 1] / p.count
            if whole - loss > ENOUGH * (whole + 0.5 * (p.penalty * p.w * p.w).sum()):
                unseen.append(p)
        left = unseen


def fit_detectors(
    rows: DataFrame,
    penalties: Sequence[float] = (DEFAULT_C,),
    left_out: Sequence[int | None] = (None,),
    gamma: float | None = None,
    landmarks: int = DEFAULT_LANDMARKS,
    seed: int = 42,
    max_iter: int = 50,
) -> list[Fit]:
    """Fit a scaler and classifier for each fold ``left_out`` (None: on all rows) and,
    within it, for each of the ``penalties``; they are not calibrated.

    All fits share each pass over ``rows`` (usable labelled rows, with a ``fold``
    from 1 if folds are left out), so there are as many passes as the slowest fit
    needs.  Keep the rows cached.
    """
    gamma = float(gamma) if gamma is not None else 1.0 / len(FEATURES)
    data = rows.select(
        "row_id", "label", F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("x"),
        F.when(F.col("label") == 1, 1.0).otherwise(-1.0).alias("y"),
        (F.col("fold") if any(f is not None for f in left_out) else F.lit(0)).alias("fold"),
    )
    h = F.xxhash64(F.lit(int(seed)), F.lit("start"), F.col("row_id"))
    problems = []
    for fold in left_out:
        kept = F.lit(True) if fold is None else F.col("fold") != fold
        means, scales = map(np.array, fit_scaler(rows.where(kept)))
        train = data.where(kept)
        n = max(train.count(), 1)
        marks = np.unique((_landmarks(train, landmarks, seed) - means) / scales, axis=0)
        space = _Space(fold, means, scales, marks, gamma)
        basis = np.eye(len(marks) + 1)
        basis[:-1, :-1] = _whitening(marks, gamma).T
        start = train.where(F.pmod(h, F.lit(-(-n // START_ROWS))) == 0).select("x", "y").toArrow().combine_chunks()
        k, y = space.values(np.array(start["x"].to_pylist(), dtype=float).reshape(-1, len(FEATURES))), start["y"].to_numpy()
        for c in penalties:
            penalty = np.append(np.full(len(marks), 1.0 / (c * n)), 0.0)
            w = np.zeros(len(basis))
            for corner in CORNERS if len(k) else ():
                search = _newton(w, basis, penalty, len(k), max_iter)
                [(w, _)] = _search([search], lambda asked: [_loss_sums(k, y, terms, corner) for terms in asked.values()])
            problems.append(_Problem(space, basis, penalty, n, w))

    _solve(data.select("x", "y", "fold"), problems, max_iter)
    fits = []
    for p in problems:
        terms = p.terms()
        detector = Detector(
            means=p.space.means.tolist(), scales=p.space.scales.tolist(), landmarks=p.space.marks.tolist(),
            alphas=terms[:-1].tolist(), intercept=float(terms[-1]), gamma=gamma, sigmoid_a=-1.0, sigmoid_b=0.0,
        )
        fits.append(Fit(detector, p.support))
    return fits


def fit_detector(
    train: DataFrame,
    c: float = DEFAULT_C,
    gamma: float | None = None,
    landmarks: int = DEFAULT_LANDMARKS,
    seed: int = 42,
    max_iter: int = 50,
    calibration: DataFrame | None = None,
    sigmoid: tuple[float, float] | None = None,
) -> Fit:
    """Fit scaler and classifier on ``train`` (usable labelled rows).

    ``gamma`` defaults to 1/14, the 'scale' rule for standardised inputs.
    With ``calibration`` rows, the sigmoid is fitted on their margins;
    otherwise on the training margins.  A given ``sigmoid`` is taken as it is.
    """
    rows = train.select("row_id", "label", *FEATURES).cache()
    [fit] = fit_detectors(rows, [c], gamma=gamma, landmarks=landmarks, seed=seed, max_iter=max_iter)
    if sigmoid is None:
        sigmoid = calibrate_detector(fit.detector, rows if calibration is None else calibration)
    fit.detector.sigmoid_a, fit.detector.sigmoid_b = sigmoid
    rows.unpersist()
    return fit


def calibrate_detector(detector: Detector, rows: DataFrame) -> tuple[float, float]:
    """The sigmoid of a detector, fitted on its margins of labelled ``rows``."""
    return calibrate(rows.select("label", margin(detector).alias("margin")))


def calibrate(scored: DataFrame, iterations: int = 25) -> tuple[float, float]:
    """Platt scaling: fit p = 1/(1 + exp(a*margin + b)) by maximum
    likelihood on ``scored`` rows (label, margin).

    Two parameters, so Newton's method converges in a few steps; each step
    is one aggregate of the gradient and Hessian over the rows.  Targets are
    smoothed as Platt proposed, which keeps separable data finite.  The
    (label, margin) pairs are kept once for all steps, so scoring runs one
    time rather than once per step.
    """
    data = scored.where(F.col("margin").isNotNull()).select(
        F.col("label").cast("double").alias("y"), F.col("margin").alias("m")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _newton_sigmoid(data, iterations)
    finally:
        data.unpersist()


def _newton_sigmoid(data: DataFrame, iterations: int) -> tuple[float, float]:
    counts = data.agg(F.sum("y").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, n = float(counts["pos"] or 0.0), float(counts["n"] or 0)
    neg = n - pos
    hi, lo = (pos + 1.0) / (pos + 2.0), 1.0 / (neg + 2.0)
    target = F.when(F.col("y") == 1, F.lit(hi)).otherwise(F.lit(lo))
    a, b = 0.0, float(np.log((neg + 1.0) / (pos + 1.0)))
    for _ in range(iterations):
        f = F.lit(a) * F.col("m") + F.lit(b)
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(f))
        g = target - p
        w = p * (F.lit(1.0) - p)
        r = data.agg(
            F.sum(g * F.col("m")).alias("ga"), F.sum(g).alias("gb"),
            F.sum(w * F.col("m") * F.col("m")).alias("haa"), F.sum(w * F.col("m")).alias("hab"), F.sum(w).alias("hbb"),
        ).first()
        grad = np.array([r["ga"] or 0.0, r["gb"] or 0.0])
        hess = np.array([[r["haa"] or 0.0, r["hab"] or 0.0], [r["hab"] or 0.0, r["hbb"] or 0.0]]) + 1e-12 * np.eye(2)
        step = np.linalg.solve(hess, grad)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-10:
            break
    return float(a), float(b)
