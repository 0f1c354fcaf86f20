"""Soft-margin linear SVM.

The score is ``w·x − b`` and the objective is ``λ‖w‖²`` plus the mean hinge
loss ``max(0, 1 − y·score)`` over rows with labels ``y ∈ {−1, +1}``; ``b`` is
not penalised and features are not scaled.

Three solvers minimise the same objective:

* ``"newton"`` (default): Newton steps on the hinge smoothed over a width
  that narrows stage by stage.  Each step is one pass in which every task
  sums a gradient and a ``(d+1) × (d+1)`` curvature matrix over its rows
  with NumPy.  The fit has converged when the estimated distance of the exact
  objective from its minimum is at most ``TOLERANCE`` of it; the model says
  whether it has.  ``svm_fit_leaving_out`` fits one model per group in the
  same passes.
* ``"mllib"``: ``pyspark.ml.classification.LinearSVC`` with
  ``regParam = 2λ`` and no standardisation, whose loss is exactly this
  objective.  MLlib aggregates gradients over blocks of rows per task.
* ``"subgradient"``: full-batch subgradient steps from zero, one aggregate
  per step, which makes the model fully determined by the data (useful as
  a reference and for teaching).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statspark.functions.scalar import linear_score
from statspark.models.moments import Persisted, partition_sums, solve_scaled


@dataclass(frozen=True)
class SvmModel:
    """Weights ``w`` and offset ``b`` of ``score = w·x − b``."""
    w: tuple[float, ...]
    b: float
    converged: bool | None = None

    def score(self, features: Sequence[str | Column]) -> Column:
        return linear_score(features, self.w, self.b)

    def penalty(self, lam: float) -> float:
        return lam * sum(x * x for x in self.w)


def _check_input(df: DataFrame, features: Sequence[str], label: str) -> int:
    """Row count, after checking for nulls, NaN and labels other than ±1 in one aggregate."""
    cond = F.lit(False)
    for c in [*features, label]:
        cond = cond | F.col(c).isNull()
        if c != label:
            cond = cond | F.isnan(F.col(c))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(cond).alias("bad"),
                 F.count_if(~F.col(label).isin(-1, 1)).alias("other")).first()
    if row["bad"]:
        raise ValueError("SVM fit input has null or NaN values")
    if row["other"]:
        raise ValueError(f"SVM labels in {label!r} must be -1 or +1")
    if not row["n"]:
        raise ValueError("SVM fit needs at least one row")
    return int(row["n"])


def svm_predict(df: DataFrame, features: Sequence[str], model: SvmModel,
                score: str = "score", prediction: str = "prediction") -> DataFrame:
    """Add the score and the ±1 class (a zero score predicts +1, NaN gives null)."""
    s = model.score(features)
    out = df.withColumn(score, s)
    sc = F.col(score)
    return out.withColumn(prediction, F.when(sc.isNull() | F.isnan(sc), F.lit(None))
                          .when(sc >= 0, F.lit(1)).otherwise(F.lit(-1)).cast("int"))


def svm_objective(df: DataFrame, features: Sequence[str], label: str, model: SvmModel,
                  lam: float = 0.01) -> DataFrame:
    """One row: ``n_rows``, mean ``hinge`` loss, ``penalty`` λ‖w‖² and ``objective``."""
    y = F.col(label).cast("double")
    hinge = F.greatest(F.lit(0.0), F.lit(1.0) - y * model.score(features))
    pen = model.penalty(lam)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(hinge).alias("hinge")).select(
        "n_rows", "hinge", F.lit(pen).alias("penalty"), (F.col("hinge") + F.lit(pen)).alias("objective"))


def svm_fit_mllib(df: DataFrame, features: Sequence[str], label: str, lam: float = 0.01,
                  max_iter: int = 100, tol: float = 1e-6) -> SvmModel:
    """Fit with MLlib's ``LinearSVC`` (labels mapped to 0/1)."""
    data = df.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in features])).alias("__x"),
                     ((F.col(label) + 1) / 2).cast("double").alias("__y"))
    est = LinearSVC(featuresCol="__x", labelCol="__y", regParam=2.0 * lam, standardization=False,
                    fitIntercept=True, maxIter=max_iter, tol=tol)
    fitted = est.fit(data)
    return SvmModel(tuple(float(v) for v in fitted.coefficients.toArray()), -float(fitted.intercept))


def svm_subgradient_step(df: DataFrame, features: Sequence[str], label: str, model: SvmModel,
                         lam: float, lr: float) -> SvmModel:
    """One full-batch subgradient step; a single aggregate over the rows."""
    y = F.col(label).cast("double")
    active = (y * model.score(features) < 1).cast("double")
    sums = df.agg(F.count(F.lit(1)).alias("n"),
                  F.sum(active * y).alias("gb"),
                  *[F.sum(active * y * F.col(c).cast("double")).alias(f"g{i}") for i, c in enumerate(features)]
                  ).collect()[0]
    n = sums["n"]
    if not n:
        raise ValueError("SVM fit needs at least one row")
    w = [wi - lr * (2.0 * lam * wi - sums[f"g{i}"] / n) for i, wi in enumerate(model.w)]
    b = model.b - lr * (sums["gb"] / n)
    return SvmModel(tuple(w), b)


def svm_fit_subgradient(df: DataFrame, features: Sequence[str], label: str, lam: float = 0.01,
                        lr: float = 0.5, steps: int = 20) -> SvmModel:
    """Fit by ``steps`` full-batch subgradient steps from ``w = 0, b = 0``.

    ``df`` should be materialised: every step reads it once.
    """
    model = SvmModel(tuple(0.0 for _ in features), 0.0)
    for _ in range(steps):
        model = svm_subgradient_step(df, features, label, model, lam, lr)
    return model


# Smoothing widths of the hinge, from wide (every row curved at the start) to narrow.
SMOOTHING = tuple(4.0 ** -k for k in range(-1, 9))
# Widths for a start close to the minimum.
FINE = SMOOTHING[3:]
# Step lengths tried at once in each line search: 1, 1/2, ..., 2^-20.
STEPS = 2.0 ** -np.arange(21)
# Step lengths at which one pass also returns the gradient and curvature.
DERIVATIVE_STEPS = 4
# Largest estimated distance from the minimum, as a share of the objective.
TOLERANCE = 1e-3
# Rows on which a fit finds its start.
SAMPLE_ROWS = 20_000


def _smoothed(z: np.ndarray, delta: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss, slope and curvature of the hinge smoothed over ``|z| < delta / 2``."""
    inside = np.abs(z) < delta / 2.0
    loss = np.where(inside, (z + delta / 2.0) ** 2 / (2.0 * delta), np.maximum(z, 0.0))
    slope = np.clip(z / delta + 0.5, 0.0, 1.0)
    return loss, slope, inside / delta


@dataclass(frozen=True)
class Question:
    """What a Newton step needs to know: sums at ``theta``, or at ``theta − t·direction`` for every step length ``t``."""
    theta: np.ndarray
    delta: float
    direction: np.ndarray | None = None

    @property
    def size(self) -> int:
        p = len(self.theta)
        return len(STEPS) + DERIVATIVE_STEPS * (2 + p + p * p)

    def sums(self, a: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Over rows ``a = (x, −1)``: the smoothed loss at all steps; at the longest also hinge, gradient and curvature."""
        direction = np.zeros_like(self.theta) if self.direction is None else self.direction
        z = (1.0 - y * (a @ self.theta))[:, None] + (y * (a @ direction))[:, None] * STEPS
        out = [_smoothed(z, self.delta)[0].sum(axis=0)]
        for own in z.T[:DERIVATIVE_STEPS]:
            loss, slope, curve = _smoothed(own, self.delta)
            out += [[loss.sum(), np.maximum(own, 0.0).sum()], a.T @ (-slope * y), ((a * curve[:, None]).T @ a).ravel()]
        return np.concatenate(out)

    def answer(self, sums: np.ndarray) -> tuple[np.ndarray, list[tuple[float, float, np.ndarray, np.ndarray]]]:
        p = len(self.theta)
        blocks = sums[len(STEPS):].reshape(DERIVATIVE_STEPS, -1)
        return sums[:len(STEPS)], [(b[0], b[1], b[2:2 + p], b[2 + p:].reshape(p, p)) for b in blocks]


def _newton(n: int, reg: np.ndarray, theta: np.ndarray, smoothing: Sequence[float], max_steps: int = 30):
    """Newton steps as a conversation: yields questions, is sent the sums over all ``n`` rows, and returns what it found.

    The result is the point and whether it converged; ``reg`` weighs the
    squares of its coordinates in the penalty.

    Smoothing adds loss to the rows near the margin and to no others.  The exact
    objective lies above its minimum by about as much as smoothing adds, plus
    what the smoothed objective can still fall, which half the Newton decrement
    estimates.  That sum is the test of convergence.  When the added loss is
    most of it, the smoothing narrows.
    """
    for delta in smoothing:
        question = Question(theta, delta)
        loss, hinge, g_sum, h_sum = question.answer((yield question))[1][0]
        for _ in range(max_steps):
            penalty = float(reg @ (theta * theta))
            f, exact = penalty + loss / n, penalty + hinge / n
            g = 2.0 * reg * theta + g_sum / n
            h = 2.0 * np.diag(reg) + h_sum / n
            if h[-1, -1] <= 0:
                # no row is curved: give the unpenalised offset the weights' curvature
                h[-1, -1] = 2.0 * reg.max()
            step = solve_scaled(h, g)
            decrease = max(float(g @ step), 0.0)
            if f - exact + decrease / 2.0 <= TOLERANCE * exact:
                return theta, True
            if decrease / 2.0 <= 0.1 * (f - exact):
                break
            question = Question(theta, delta, step)
            losses, derivatives = question.answer((yield question))
            points = theta - STEPS[:, None] * step
            lower = np.flatnonzero((points * points) @ reg + losses / n <= f - 1e-4 * STEPS * decrease)
            if not len(lower):
                break
            theta = points[lower[0]]
            if lower[0] < DERIVATIVE_STEPS:
                loss, hinge, g_sum, h_sum = derivatives[lower[0]]
            else:
                question = Question(theta, delta)
                loss, hinge, g_sum, h_sum = question.answer((yield question))[1][0]
    return theta, False


def _converse(fits: dict, ask) -> dict[object, tuple[np.ndarray, bool]]:
    """Run several fits side by side: ``ask`` answers the questions of all fits that still have one."""
    found, questions = {}, {name: next(fit) for name, fit in fits.items()}
    while questions:
        sums = ask(questions)
        for name in list(questions):
            try:
                questions[name] = fits[name].send(sums[name])
            except StopIteration as end:
                found[name] = end.value
                del questions[name]
    return found


def svm_fit_newton(data: DataFrame, features: Sequence[str], counts: dict[float | None, int], lam: float = 0.01,
                   sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> dict[float | None, SvmModel]:
    """Minimise the objective by Newton steps on the smoothed hinge, one model for each key of ``counts``.

    ``data`` has the features and ``__y`` (±1) as doubles.  The key None stands
    for a model of all rows, any other for a model of the rows whose
    ``__group`` differs from it; the values are the models' row counts.  Every
    pass over ``data`` answers the questions of all models.

    A sample of about ``sample_rows`` rows gives the starting points.  The fit
    itself, its test of convergence included, runs over all rows.  Steps are
    taken in features shifted and scaled to the sample's means and deviations,
    which changes neither the objective nor its minimum but keeps the equations
    for a step well conditioned.
    """
    features, total = list(features), max(counts.values())
    columns = [*features, "__y"] + (["__group"] if set(counts) != {None} else [])
    start = np.zeros(len(features) + 1)
    few = data.select(*columns).sample(min(1.0, sample_rows / total), seed).toArrow()
    sample = {c: few[c].to_numpy() for c in columns}
    x = np.column_stack([sample[c] for c in features])
    shift = x.mean(axis=0) if len(x) else np.zeros(len(features))
    scale = x.std(axis=0) if len(x) else np.ones(len(features))
    scale[scale == 0] = 1.0
    reg = np.r_[lam / scale ** 2, 0.0]

    def rows(cols: dict[str, np.ndarray]) -> np.ndarray:
        return np.column_stack([*[(cols[c] - m) / s for c, m, s in zip(features, shift, scale)], -np.ones(len(cols["__y"]))])

    a = rows(sample)

    def kept(cols: dict[str, np.ndarray], name: float | None) -> np.ndarray | slice:
        return slice(None) if name is None else cols["__group"] != name

    def ask_sample(questions: dict[object, Question]) -> dict[object, np.ndarray]:
        return {name: q.sums(a[kept(sample, name)], sample["__y"][kept(sample, name)]) for name, q in questions.items()}

    def ask_all(questions: dict[object, Question]) -> dict[object, np.ndarray]:
        def sums(cols: dict[str, np.ndarray]) -> np.ndarray:
            own = rows(cols)
            return np.concatenate([q.sums(own[kept(cols, name)], cols["__y"][kept(cols, name)]) for name, q in questions.items()])

        sizes = [q.size for q in questions.values()]
        found = partition_sums(data, columns, sums, sum(sizes))
        return dict(zip(questions, np.split(found, np.cumsum(sizes)[:-1])))

    near = {name: n for name in counts if (n := len(sample["__y"][kept(sample, name)]))}
    begin = _converse({name: _newton(n, reg, start, SMOOTHING) for name, n in near.items()}, ask_sample)
    found = _converse({name: _newton(n, reg, begin[name][0], FINE) if name in begin else _newton(n, reg, start, SMOOTHING)
                       for name, n in counts.items()}, ask_all)
    # a start that led nowhere: take the whole way from the widest smoothing
    found |= _converse({name: _newton(n, reg, start, SMOOTHING) for name, n in counts.items() if not found[name][1]}, ask_all)
    models = {}
    for name, (theta, converged) in found.items():
        w = theta[:-1] / scale
        models[name] = SvmModel(tuple(w.tolist()), float(theta[-1] + w @ shift), converged)
    return models


def svm_fit(df: DataFrame, features: Sequence[str], label: str, lam: float = 0.01,
            solver: str = "newton", **kw) -> SvmModel:
    """Fit a soft-margin linear SVM on ±1 labels with the chosen solver.

    ``newton`` (default): smoothed-hinge Newton steps, a few passes over the
    rows held in memory for the fit.  ``mllib``: MLlib's ``LinearSVC``.
    ``subgradient``: full-batch subgradient steps.
    """
    n = _check_input(df, features, label)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("__y"))
    with Persisted(data) as cached:
        if solver == "newton":
            return svm_fit_newton(cached, features, {None: n}, lam, **kw)[None]
        if solver == "mllib":
            return svm_fit_mllib(cached, features, "__y", lam, **kw)
        if solver == "subgradient":
            return svm_fit_subgradient(cached, features, "__y", lam, **kw)
    raise ValueError(f"unknown SVM solver {solver!r}")


def svm_fit_leaving_out(df: DataFrame, features: Sequence[str], label: str, group: str, lam: float = 0.01) -> dict[int, SvmModel]:
    """For each value of ``group`` (whole numbers), the SVM of all rows outside it.

    All models are fitted in the same passes over the rows.  A group that holds
    every row leaves none to fit on and is an error.
    """
    n = _check_input(df, features, label)
    sizes = {r[0]: r["count"] for r in df.groupBy(group).count().collect()}
    if None in sizes or max(sizes.values()) == n:
        raise ValueError(f"{group!r} must have no nulls and at least two values")
    data = df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("__y"),
                     F.col(group).cast("double").alias("__group"))
    with Persisted(data) as cached:
        models = svm_fit_newton(cached, features, {float(g): n - size for g, size in sizes.items()}, lam)
    return {g: models[float(g)] for g in sizes}


def _check_boundary(model: SvmModel, dim: int) -> None:
    if len(model.w) != dim:
        raise ValueError(f"boundary needs a {dim}-feature model, got {len(model.w)}")
    if model.w[-1] == 0:
        raise ValueError("the last weight is zero: the boundary cannot be solved for it")


LEVELS = (-1, 0, 1)


def svm_boundary_2d(extent: DataFrame, model: SvmModel, points: int = 100,
                    lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Decision line (level 0) and margin lines (±1) across an extent of ``x1``.

    ``extent`` has one row with ``lo`` and ``hi``; ``x1`` takes ``points``
    evenly spaced values, ends included, and ``x2`` solves ``w·x − b = level``.
    Output: ``level, point (1-based), x1, x2``.
    """
    _check_boundary(model, 2)
    w1, w2 = model.w
    grid = extent.select(lo, hi, F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    grid = grid.select("point", (F.col(lo) + (F.col(hi) - F.col(lo)) * (F.col("point") - 1).cast("double")
                                 / F.lit(float(points - 1))).alias("x1"))
    lv = grid.select("point", "x1", F.explode(F.array(*[F.lit(c) for c in LEVELS])).alias("level"))
    x2 = (F.col("level").cast("double") + F.lit(model.b) - F.lit(w1) * F.col("x1")) / F.lit(w2)
    return lv.select(F.col("level").cast("int"), F.col("point").cast("int"), "x1", x2.alias("x2"))


def svm_boundary_3d(points: DataFrame, model: SvmModel, x1: str = "x1", x2: str = "x2") -> DataFrame:
    """Decision plane and margin planes: ``x3`` solving ``w·x − b = level`` at each (x1, x2)."""
    _check_boundary(model, 3)
    w1, w2, w3 = model.w
    lv = points.withColumn("level", F.explode(F.array(*[F.lit(c) for c in LEVELS])))
    lv = lv.withColumn("level", F.col("level").cast("int"))
    x3 = (F.col("level").cast("double") + F.lit(model.b) - F.lit(w1) * F.col(x1) - F.lit(w2) * F.col(x2)) / F.lit(w3)
    return lv.withColumn("x3", x3)
