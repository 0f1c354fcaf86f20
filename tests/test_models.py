"""SVM, probit and tree models on small point sets and against NumPy versions."""

from __future__ import annotations

import numpy as np
import pytest

from statspark.models.moments import FAN_IN, partition_sums
from statspark.models.probit import ProbitModel, probit_fit, probit_predict
from statspark.models.svm import (
    SvmModel,
    svm_boundary_2d,
    svm_boundary_3d,
    svm_fit,
    svm_fit_leaving_out,
    svm_objective,
    svm_predict,
)
from statspark.models.tree import tree_fit, tree_predict
from tests import brute

# Six labelled points in the plane and in space, and two unlabelled probes each.
POINTS_2D = [(1.0, 7.0, -1), (2.0, 8.0, -1), (3.0, 8.0, -1), (5.0, 0.0, 1), (6.0, -1.0, 1), (7.0, 3.0, 1)]
PROBES_2D = [(0.0, 8.0), (5.0, -5.0)]
POINTS_3D = [(1.0, 7.0, -4.0, -1), (2.0, 8.0, -5.0, -1), (3.0, 8.0, -4.0, -1),
             (5.0, 1.0, 2.0, 1), (6.0, -1.0, 3.0, 1), (7.0, 3.0, 5.0, 1)]
PROBES_3D = [(0.0, 8.0, -4.0), (5.0, -5.0, 3.0)]
OPT_2D = SvmModel((8 / 41, -10 / 41), -15 / 41)
OPT_3D = SvmModel((8 / 109, -16 / 109, 15 / 109), -55 / 109)


def test_known_optima_objective(spark):
    df2 = spark.createDataFrame(POINTS_2D, "x1 double, x2 double, y int")
    df3 = spark.createDataFrame(POINTS_3D, "x1 double, x2 double, x3 double, y int")
    o2 = svm_objective(df2, ["x1", "x2"], "y", OPT_2D, 0.01).first()
    o3 = svm_objective(df3, ["x1", "x2", "x3"], "y", OPT_3D, 0.01).first()
    assert o2["hinge"] == pytest.approx(0.0, abs=1e-12) and o2["objective"] == pytest.approx(0.04 / 41)
    assert o3["hinge"] == pytest.approx(0.0, abs=1e-12) and o3["objective"] == pytest.approx(0.05 / 109)
    x = np.array([p[:2] for p in POINTS_2D])
    y = np.array([p[2] for p in POINTS_2D], dtype=float)
    assert brute.svm_minimum(x, y, 0.01) == pytest.approx(0.04 / 41, rel=0.02)


@pytest.mark.parametrize("solver", ["mllib", "subgradient"])
def test_fitted_svm_classifies_probes(spark, solver):
    df = spark.createDataFrame(POINTS_2D, "x1 double, x2 double, y int")
    kw = {"max_iter": 50} if solver == "mllib" else {"lr": 0.05, "steps": 300}
    model = svm_fit(df, ["x1", "x2"], "y", solver=solver, **kw)
    probes = spark.createDataFrame(PROBES_2D, "x1 double, x2 double")
    got = [r["prediction"] for r in svm_predict(probes, ["x1", "x2"], model).collect()]
    assert got == [-1, 1]
    obj = svm_objective(df, ["x1", "x2"], "y", model, 0.01).first()["objective"]
    assert obj >= 0.04 / 41 - 1e-12


def test_svm_fit_rejects_bad_input(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 1)], "x double, y int")
    with pytest.raises(ValueError):
        svm_fit(df, ["x"], "y")
    df = spark.createDataFrame([(None, 1), (2.0, -1)], "x double, y int")
    with pytest.raises(ValueError):
        svm_fit(df, ["x"], "y")


def test_subgradient_steps_match_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2))
    y = np.where(x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=0.5, size=400) > 0, 1.0, -1.0)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "x1 double, x2 double, y int")
    model = svm_fit(df.repartition(3), ["x1", "x2"], "y", solver="subgradient", lr=0.5, steps=20)
    w, b = brute.svm_subgradient(x, y, 0.01, 0.5, 20)
    assert model.w == pytest.approx(tuple(w), abs=1e-12) and model.b == pytest.approx(b, abs=1e-12)


def test_mllib_svm_reaches_the_minimum(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(600, 3)) * [1.0, 3.0, 0.5]
    y = np.where(x @ [1.0, -0.4, 2.0] + 0.3 + rng.normal(scale=0.7, size=600) > 0, 1.0, -1.0)
    df = spark.createDataFrame([(*map(float, r), int(c)) for r, c in zip(x, y)], "a double, b double, c double, y int")
    model = svm_fit(df, ["a", "b", "c"], "y")
    got = svm_objective(df, ["a", "b", "c"], "y", model, 0.01).first()["objective"]
    assert got <= 1.01 * brute.svm_minimum(x, y, 0.01)


def test_boundaries_solve_the_levels(spark):
    ext = spark.createDataFrame([(-5.0, 5.0)], "lo double, hi double")
    rows = svm_boundary_2d(ext, OPT_2D, 5).collect()
    assert len(rows) == 15
    for r in rows:
        score = OPT_2D.w[0] * r["x1"] + OPT_2D.w[1] * r["x2"] - OPT_2D.b
        assert score == pytest.approx(r["level"], abs=1e-9)
    assert sorted({r["x1"] for r in rows}) == [-5.0, -2.5, 0.0, 2.5, 5.0]
    pts = spark.createDataFrame([(1.0, 2.0), (-3.0, 0.5)], "x1 double, x2 double")
    for r in svm_boundary_3d(pts, OPT_3D).collect():
        score = sum(w * v for w, v in zip(OPT_3D.w, (r["x1"], r["x2"], r["x3"]))) - OPT_3D.b
        assert score == pytest.approx(r["level"], abs=1e-9)
    with pytest.raises(ValueError):
        svm_boundary_2d(ext, SvmModel((1.0, 0.0), 0.0))
    with pytest.raises(ValueError):
        svm_boundary_3d(pts, OPT_2D)


def test_probit_on_one_binary_feature(spark):
    rows = [(0.0, 1), (0.0, 0), (0.0, 0), (0.0, 0), (1.0, 1), (1.0, 1), (1.0, 1), (1.0, 0)]
    df = spark.createDataFrame(rows, "x double, y int")
    m = probit_fit(df, ["x"], "y")
    assert m.intercept == pytest.approx(-0.674490, abs=1e-6)
    assert m.coefficients[0] == pytest.approx(1.348980, abs=1e-6)
    probs = [r["probability"] for r in probit_predict(df, ["x"], m).collect()]
    assert probs[0] == pytest.approx(0.25, abs=1e-9) and probs[-1] == pytest.approx(0.75, abs=1e-9)


def test_probit_predict_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(0.0,), (-0.1,), (None,)], "x double")
    got = [r["prediction"] for r in probit_predict(df, ["x"], ProbitModel(0.0, (1.0,))).collect()]
    assert got == [1, 0, None]


def test_probit_matches_numpy_fisher_scoring(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 2))
    y = (x @ [0.8, -1.2] + 0.2 + rng.normal(size=500) > 0).astype(float)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, y int")
    m = probit_fit(df, ["a", "b"], "y")
    beta, ll = brute.probit_irls(x, y)
    assert (m.intercept, *m.coefficients) == pytest.approx(tuple(beta), rel=1e-6, abs=1e-8)
    assert m.loglik == pytest.approx(ll, rel=1e-9) and m.converged


def test_tree_splits_between_two_points(spark):
    df = spark.createDataFrame([(0.0, 0), (2.0, 1)], "x double, y int")
    model = tree_fit(df, ["x"], "y")
    assert model.depth == 1
    probe = spark.createDataFrame([(0.0,), (0.9,), (1.1,), (2.0,)], "x double")
    assert [r["prediction"] for r in tree_predict(probe, ["x"], model).collect()] == [0, 0, 1, 1]


def test_partial_sums_are_added_in_a_tree(spark):
    df = spark.range(0, 1000, numPartitions=2 * FAN_IN + 3).selectExpr("cast(id as double) as x")
    got = partition_sums(df, ["x"], lambda cols: np.array([cols["x"].sum(), len(cols["x"])]), 2)
    assert got.tolist() == [499500.0, 1000.0]


def test_models_that_leave_a_group_out_match_separate_fits(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 2)) * [1.0, 40.0] + [3.0, 500.0]
    y = np.where(x[:, 0] * 40 + x[:, 1] + rng.normal(scale=20, size=900) > 620, 1, -1)
    df = spark.createDataFrame([(*map(float, r), int(c), i % 3) for i, (r, c) in enumerate(zip(x, y))],
                               "a double, b double, y int, g int").repartition(5)
    models = svm_fit_leaving_out(df, ["a", "b"], "y", "g")
    for g, model in models.items():
        rest = np.arange(900) % 3 != g
        got = brute.svm_objective(x[rest], y[rest], np.array(model.w), model.b, 0.01)
        alone = svm_fit(df.where(f"g <> {g}"), ["a", "b"], "y")
        assert model.converged and alone.converged
        assert got == pytest.approx(brute.svm_objective(x[rest], y[rest], np.array(alone.w), alone.b, 0.01), rel=2e-3)
        # no small move lowers the objective by more than the stated tolerance
        for step in rng.normal(size=(200, 3)) * [0.05, 0.002, 0.2]:
            assert brute.svm_objective(x[rest], y[rest], np.array(model.w) + step[:2], model.b + step[2], 0.01) >= 0.998 * got
    with pytest.raises(ValueError):
        svm_fit_leaving_out(df.where("g = 1"), ["a", "b"], "y", "g")


def test_a_start_from_few_rows_still_reaches_the_minimum(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 2))
    y = np.where(x @ [1.0, 2.0] + rng.normal(scale=0.5, size=3000) > 0.2, 1.0, -1.0)
    df = spark.createDataFrame([(*map(float, r), int(c)) for r, c in zip(x, y)], "a double, b double, y int").repartition(4)
    model = svm_fit(df, ["a", "b"], "y", sample_rows=30)
    assert model.converged
    assert brute.svm_objective(x, y, np.array(model.w), model.b, 0.01) <= 1.002 * brute.svm_minimum(x, y, 0.01)
