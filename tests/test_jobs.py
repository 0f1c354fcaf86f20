"""Whole-table jobs whose result no SQL statement can state.

Fits are checked against NumPy versions on the same clean rows, model
comparisons against their accuracy floors, and the face basis against
NumPy's SVD of the same training images.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statspark.plans import banknote, faces, occupancy, trials
from tests import brute


def _notes(spark, data_dir):
    rows = banknote.clean_notes(spark, data_dir).orderBy("note_id").collect()
    x = np.array([[r[c] for c in banknote.FEATURES] for r in rows])
    return x, np.array([r["label"] for r in rows], dtype=float)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_banknote_svm_fit_reaches_minimum(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    got = banknote.banknote_svm_fit(spark, data_dir).first()
    x, y01 = _notes(spark, data_dir)
    y = 2 * y01 - 1
    w = np.array([got["w1"], got["w2"], got["w3"], got["w4"]])
    assert got["objective"] == pytest.approx(brute.svm_objective(x, y, w, got["b"], 0.01), rel=1e-9)
    assert got["objective"] <= 1.01 * brute.svm_minimum(x, y, 0.01)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_banknote_probit_fit_matches_numpy(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    got = banknote.banknote_probit_fit(spark, data_dir).first()
    x, y = _notes(spark, data_dir)
    beta, ll = brute.probit_irls(x, y)
    assert [got["intercept"], got["c1"], got["c2"], got["c3"], got["c4"]] == pytest.approx(list(beta), rel=1e-5, abs=1e-7)
    assert got["loglik"] == pytest.approx(ll, rel=1e-7)


def test_occupancy_probit_fit_matches_numpy(spark, sf001):
    got = occupancy.occupancy_probit_fit(spark, sf001).first()
    rows = occupancy.clean_readings(spark, sf001).collect()
    x = np.array([[r[c] for c in occupancy.SENSORS] for r in rows])
    y = np.array([r["occupancy"] for r in rows], dtype=float)
    beta, ll = brute.probit_irls(x, y)
    if got["converged"]:
        assert got["loglik"] == pytest.approx(ll, rel=1e-4, abs=1e-3)
    else:
        assert got["loglik"] >= ll - 1e-3 * abs(ll)


def test_banknote_holdout_and_competition_floors(spark, sf01):
    ev = {r["model"]: r for r in banknote.banknote_holdout_evaluation(spark, sf01).collect()}
    assert set(ev) == {"svm", "probit", "tree"}
    n = ev["svm"]["n_train"] + ev["svm"]["n_test"]
    assert ev["svm"]["n_train"] == round(0.8 * n)
    assert ev["svm"]["accuracy"] >= 0.83 and ev["probit"]["accuracy"] >= 0.83 and ev["tree"]["accuracy"] >= 0.75
    for r in ev.values():
        assert r["accuracy"] == pytest.approx(1 - r["miss_neg"] - r["miss_pos"])
    comp = banknote.banknote_model_competition(spark, sf01).collect()
    winners = [r for r in comp if r["winner"]]
    assert len(winners) == 1
    best = max(r["val_accuracy"] for r in comp)
    assert winners[0]["val_accuracy"] == best
    assert winners[0]["model"] == min(r["model"] for r in comp if r["val_accuracy"] == best)
    assert winners[0]["val_accuracy"] >= 0.83 and winners[0]["test_accuracy"] >= 0.8
    assert all(r["test_accuracy"] is None for r in comp if not r["winner"])
    n3 = comp[0]["n_train"] + comp[0]["n_val"] + comp[0]["n_test"]
    assert (comp[0]["n_train"], comp[0]["n_val"]) == (round(0.7 * n3), round(0.2 * n3))


def test_occupancy_models_floors(spark, sf01):
    ev = {r["model"]: r["accuracy"] for r in occupancy.occupancy_holdout_evaluation(spark, sf01).collect()}
    assert ev["svm"] >= 0.93 and ev["probit"] >= 0.93 and ev["tree"] >= 0.94
    abl = {r["variant"]: r for r in occupancy.occupancy_time_feature_ablation(spark, sf01).collect()}
    assert abl["base"]["n_features"] == 5 and abl["timed"]["n_features"] == 9
    assert abl["base"]["accuracy"] >= 0.90 and abl["timed"]["accuracy"] >= 0.90
    assert abl["base"]["gain"] == pytest.approx(abl["timed"]["accuracy"] - abl["base"]["accuracy"])
    tree = occupancy.occupancy_tree_classify(spark, sf01)
    acc = tree.agg(F.avg((F.col("prediction") == F.col("occupancy")).cast("double"))).first()[0]
    assert acc >= 0.94


def test_banknote_tree_classify(spark, sf01):
    out = banknote.banknote_tree_classify(spark, sf01)
    n = banknote.clean_notes(spark, sf01).count()
    assert out.count() == n - round(0.8 * n)
    acc = out.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.75


def test_random_unit_belongs_to_run_and_repeats(spark, odd):
    picks = trials.trial_random_unit(spark, odd)
    units = trials.trial_unit_rates(spark, odd)
    joined = picks.join(units, ["run_id", "unit_id"])
    assert joined.count() == picks.count() == units.select("run_id").distinct().count()
    assert joined.where((picks["n_trials"] != units["n_trials"]) | (picks["rate"] != units["rate"])).count() == 0
    again = trials.trial_random_unit(spark, odd)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, picks.collect()))


def test_audit_random_curve_matches_brute_force(spark, sf001):
    audit = {round(r["eps"], 12): r for r in trials.coin_concentration_audit(spark, sf001).collect()}
    mu = {r["run_id"]: r["mu"] for r in trials.run_rates(spark, sf001).collect()}
    picks = trials.trial_random_unit(spark, sf001).collect()
    devs = [abs(r["rate"] - mu[r["run_id"]]) for r in picks if r["run_id"] in mu]
    for i in range(0, 1000, 7):
        eps = 0.075 * i / 999
        want = sum(1 for d in devs if d > eps) / len(devs)
        assert audit[round(eps, 12)]["random_exceedance"] == pytest.approx(want, abs=1e-12)
    curve = [audit[k] for k in sorted(audit)]
    for a, b in zip(curve, curve[1:]):
        for c in ("first_exceedance", "random_exceedance", "min_exceedance"):
            assert b[c] <= a[c]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_run_audit_summary_matches_brute_force(spark, request, scale):
    import pandas as pd
    data_dir = request.getfixturevalue(scale)
    raw = pd.read_parquet(f"{data_dir}/coin_trials.parquet").drop_duplicates("trial_id")
    raw = raw[raw["outcome"].notna()]
    u = raw.groupby(["run_id", "unit_id"])["outcome"].agg(["count", "sum"]).reset_index()
    u["rate"] = u["sum"] / u["count"]
    mu = pd.read_parquet(f"{data_dir}/trial_runs.parquet").set_index("run_id")["mu"].to_dict()
    random = {r["run_id"]: r["unit_id"] for r in trials.trial_random_unit(spark, data_dir).collect()}
    got = {r["run_id"]: r for r in trials.trial_run_audit_summary(spark, data_dir).collect()}
    want_runs = {int(r) for r in u["run_id"].unique() if r in mu}
    assert set(got) == want_runs
    for run, g in u.groupby("run_id"):
        if run not in mu:
            continue
        row = got[int(run)]
        first = g.sort_values("unit_id").iloc[0]
        low = g.sort_values(["rate", "unit_id"]).iloc[0]
        rnd = g[g["unit_id"] == random[run]].iloc[0]
        assert row["n_units"] == len(g) and row["n_trials"] == int(g["count"].sum())
        assert row["mu"] == mu[run]
        for name, pick in (("first", first), ("min", low), ("random", rnd)):
            assert row[f"{name}_unit"] == pick["unit_id"] and row[f"{name}_trials"] == pick["count"]
            assert row[f"{name}_dev"] == pytest.approx(abs(pick["rate"] - mu[run]), abs=1e-15)
        assert row["min_dev"] >= 0


@pytest.fixture(scope="module")
def face_truth(spark, sf001):
    imgs = faces.with_sides(faces.valid_images(spark, sf001)).orderBy("image_id").collect()
    train = np.array([r["pixels"] for r in imgs if r["split"] == "train"], dtype=float)
    held = [r for r in imgs if r["split"] == "holdout"]
    mean = train.mean(axis=0)
    _, s, vt = np.linalg.svd(train - mean, full_matrices=False)
    keep = s >= 1e-9 * s[0]
    return mean, s[keep], vt[keep], held


def test_face_basis_matches_numpy(spark, sf001, face_truth):
    mean, s, vt, _ = face_truth
    got = faces.face_basis_fit(spark, sf001).orderBy("component").collect()
    assert len(got) == len(s)
    assert [r["sigma"] for r in got] == pytest.approx(list(s), rel=1e-8)
    comps = np.array([r["vector"] for r in got])
    assert np.allclose(comps @ comps.T, np.eye(len(s)), atol=1e-8)
    distinct = np.r_[np.diff(s) < -1e-6 * s[0], True] & np.r_[True, np.diff(s) < -1e-6 * s[0]]
    dots = np.abs(np.sum(comps * vt, axis=1))
    assert np.allclose(dots[distinct], 1.0, atol=1e-6)
    mean_rows = faces.face_mean_image(spark, sf001).orderBy("pixel").collect()
    assert [r["mean"] for r in mean_rows] == pytest.approx(list(mean), rel=1e-12)


def test_face_rank_and_reconstruction_match_numpy(spark, sf001, face_truth):
    mean, s, vt, held = face_truth
    run = np.cumsum(s) / s.sum()
    r95 = int(np.nonzero(run >= 0.95)[0][0] + 1)
    ranks = {r["power"]: r["rank"] for r in faces.face_rank_choice(spark, sf001).collect()}
    run2 = np.cumsum(s ** 2) / np.sum(s ** 2)
    assert ranks == {1: r95, 2: int(np.nonzero(run2 >= 0.95)[0][0] + 1)}
    probes = {}
    for r in held:
        best = probes.get(r["subject_id"])
        if best is None or (r["shot_no"], r["image_id"]) < (best["shot_no"], best["image_id"]):
            probes[r["subject_id"]] = r
    got = {r["image_id"]: r for r in faces.face_holdout_reconstruction(spark, sf001).collect()}
    assert set(got) == {p["image_id"] for p in probes.values()}
    u = vt[:r95]
    for p in probes.values():
        x = np.array(p["pixels"]) - mean
        rel = np.linalg.norm(x - u.T @ (u @ x)) / np.linalg.norm(x)
        assert got[p["image_id"]]["rank"] == r95
        assert got[p["image_id"]]["rel_error"] == pytest.approx(rel, rel=1e-6)
    curve = {r["rank"]: r["mean_rel_error"] for r in faces.face_rank_error_curve(spark, sf001).collect()}
    xs = np.array([r["pixels"] for r in held]) - mean
    for k in (1, r95, len(s)):
        uk = vt[:k]
        want = np.mean(np.linalg.norm(xs - xs @ uk.T @ uk, axis=1) / np.linalg.norm(xs, axis=1))
        assert curve[k] == pytest.approx(want, rel=1e-6)


def test_face_project_and_top_components(spark, sf001, face_truth):
    mean, s, vt, held = face_truth
    comps = np.array([r["vector"] for r in faces.face_basis_fit(spark, sf001).orderBy("component").collect()])
    proj = {(r["image_id"], r["component"]): r["weight"] for r in faces.face_project(spark, sf001).collect()}
    top = faces.face_top_components(spark, sf001).collect()
    by_image = {}
    for r in top:
        by_image.setdefault(r["image_id"], []).append(r)
    run = np.cumsum(s) / s.sum()
    r95 = int(np.nonzero(run >= 0.95)[0][0] + 1)
    for h in held:
        w = comps @ (np.array(h["pixels"]) - mean)
        for k in range(min(10, len(s))):
            assert proj[(h["image_id"], k + 1)] == pytest.approx(w[k], rel=1e-6, abs=1e-6)
        order = sorted(range(r95), key=lambda j: (-w[j], j))[: min(10, r95)]
        ranked = sorted(by_image[h["image_id"]], key=lambda r: r["rank"])
        assert [r["component"] for r in ranked] == [j + 1 for j in order]


def test_face_basis_approx_is_close(spark, sf001, face_truth):
    _, s, vt, _ = face_truth
    k = min(20, len(s))
    got = faces.face_basis_approx(spark, sf001).orderBy("component").collect()
    assert len(got) == 20
    sig = np.array([r["sigma"] for r in got])[:k]
    assert np.all(np.abs(sig - s[:k]) <= 0.01 * s[:k])
    comps = np.array([r["vector"] for r in got])
    assert np.allclose(comps @ comps.T, np.eye(len(comps)), atol=1e-6)
    span = vt[:k]
    assert np.all(np.sum((comps[:k] @ span.T) ** 2, axis=1) >= 0.99)


def test_face_component_lookup_rounds_weights(spark, sf001):
    top = {(r["image_id"], r["rank"]): r for r in faces.face_top_components(spark, sf001).collect()}
    look = faces.face_component_lookup(spark, sf001).collect()
    assert look
    basis = {r["component"]: r["vector"] for r in faces.face_basis_fit(spark, sf001).collect()}
    for r in look:
        t = top[(r["image_id"], r["rank"])]
        assert r["component"] == t["component"]
        assert r["weight"] == pytest.approx(round(t["weight"] * 10) / 10)
        assert r["vector"] == pytest.approx(basis[r["component"]])
    assert math.isfinite(sum(r["weight"] for r in look))
