"""Low-rank basis operators against hand cases and NumPy's SVD."""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from statspark.functions import batches
from statspark.operators import basis as basis_module
from statspark.operators import nearest, wide_basis
from statspark.operators.basis import (
    basis_fit,
    basis_fit_approx,
    basis_project,
    basis_reconstruct,
    center_vectors,
    choose_rank,
    cumulative_share,
    mean_vector,
    orient,
    pixel_grid,
    rank_error_curve,
    rank_for,
    reconstruction_error,
    top_components,
)
from statspark.operators.nearest import nearest_centres
from statspark.operators.wide_basis import basis_tables, pairings
from statspark.plans import faces


def _frame(spark, mat, parts=1):
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(mat)]
    return spark.createDataFrame(rows, "id long, v array<double>").repartition(parts)


def test_four_points_by_hand(spark):
    df = _frame(spark, [(15, 20), (5, 20), (10, 21), (10, 19)])
    mean, n = mean_vector(df, "v")
    assert list(mean) == [10.0, 20.0] and n == 4
    b = basis_fit(df, "v")
    assert b.sigma == pytest.approx([math.sqrt(50), math.sqrt(2)])
    assert np.allclose(b.components, [[1.0, 0.0], [0.0, 1.0]])
    spectrum = b.to_frame(spark).select("component", "sigma")
    shares = cumulative_share(spectrum).orderBy("component").collect()
    assert shares[0]["share"] == pytest.approx(math.sqrt(50) / (math.sqrt(50) + math.sqrt(2)))
    assert shares[-1]["cumulative"] == pytest.approx(1.0)
    assert choose_rank(spectrum, 0.95, 1).first()["rank"] == 2 == rank_for(b, 0.95, 1)
    assert choose_rank(spectrum, 0.95, 2).first()["rank"] == 1 == rank_for(b, 0.95, 2)
    probe = _frame(spark, [(13, 24)])
    assert basis_project(probe, b, 1, "v", ["id"]).first()["weights"] == pytest.approx([3.0])
    rec = basis_reconstruct(probe, b, 1, "v", ["id"]).first()
    assert rec["original"] == pytest.approx([3.0, 4.0]) and rec["reconstruction"] == pytest.approx([3.0, 0.0])
    with_mean = basis_reconstruct(probe, b, 1, "v", ["id"], add_mean=True).first()
    assert with_mean["reconstruction"] == pytest.approx([13.0, 20.0])
    centred = center_vectors(probe, "v", mean, out="c").first()["c"]
    assert centred == [3.0, 4.0]


def test_top_components_signed_order(spark):
    df = spark.createDataFrame([(1, [-9.0, 2.0, 5.0, 2.0]), (2, [1.0])], "id int, weights array<double>")
    got = top_components(df, 3, key_cols=["id"]).orderBy("id", "rank").collect()
    assert [(r["id"], r["rank"], r["component"]) for r in got] == [(1, 1, 3), (1, 2, 2), (1, 3, 4), (2, 1, 1)]


def test_pixel_grid_column_major(spark):
    df = spark.createDataFrame([(7, 2, [10.0, 40.0, 20.0, 50.0, 30.0, 60.0])], "id int, h int, v array<double>")
    got = {(r["row"], r["col"]): r["value"] for r in pixel_grid(df, "v", "h", ["id"]).collect()}
    assert got == {(1, 1): 10.0, (2, 1): 40.0, (1, 2): 20.0, (2, 2): 50.0, (1, 3): 30.0, (2, 3): 60.0}


@pytest.fixture(scope="module")
def lowrank():
    rng = np.random.default_rng(4)
    n, d, k = 300, 40, 6
    base = rng.normal(size=(n, k)) * np.array([30, 20, 12, 8, 5, 3]) @ np.linalg.qr(rng.normal(size=(d, k)))[0].T
    return base + rng.normal(scale=0.3, size=(n, d)) + 5.0


def test_exact_basis_matches_numpy(spark, lowrank):
    b = basis_fit(_frame(spark, lowrank, parts=6), "v")
    xc = lowrank - lowrank.mean(axis=0)
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    assert b.sigma == pytest.approx(s[: b.rank], rel=1e-9)
    assert np.allclose(b.components @ b.components.T, np.eye(b.rank), atol=1e-10)
    assert np.allclose(np.abs(np.sum(b.components * vt[: b.rank], axis=1)), 1.0, atol=1e-8)
    assert float(np.sum(b.sigma ** 2)) == pytest.approx(float(np.sum(xc * xc)), rel=1e-10)
    for v in b.components:
        assert v[int(np.argmax(np.abs(v)))] > 0


def test_exact_basis_drops_null_directions(spark):
    rows = [(float(i), 2.0 * i, 0.0) for i in range(10)]
    b = basis_fit(_frame(spark, rows, parts=3), "v")
    assert b.rank == 1


def test_approximate_basis_is_close(spark, lowrank):
    exact = basis_fit(_frame(spark, lowrank), "v")
    approx = basis_fit_approx(_frame(spark, lowrank, parts=4), "v", k=5, oversample=5, passes=4)
    assert approx.sigma == pytest.approx(exact.sigma[:5], rel=1e-6)
    overlap = approx.components @ exact.components[:5].T
    assert np.allclose(np.abs(np.diag(overlap)), 1.0, atol=1e-6)


def test_errors_and_error_curve_match_numpy(spark, lowrank):
    train, probes = lowrank[:250], lowrank[250:]
    b = basis_fit(_frame(spark, train, parts=4), "v")
    xc = probes - train.mean(axis=0)
    curve = {r["rank"]: (r["n_probes"], r["mean_rel_error"])
             for r in rank_error_curve(_frame(spark, probes, parts=3), b, "v").collect()}
    errs = []
    for r in range(1, b.rank + 1):
        u = b.components[:r]
        rel = np.linalg.norm(xc - xc @ u.T @ u, axis=1) / np.linalg.norm(xc, axis=1)
        errs.append(rel.mean())
        assert curve[r][0] == len(probes)
        assert curve[r][1] == pytest.approx(rel.mean(), rel=1e-7, abs=1e-9)
    assert all(a >= b - 1e-12 for a, b in zip(errs, errs[1:]))
    one = {r["id"]: r["rel_error"] for r in reconstruction_error(_frame(spark, probes), b, 3, "v", ["id"]).collect()}
    u = b.components[:3]
    want = np.linalg.norm(xc - xc @ u.T @ u, axis=1) / np.linalg.norm(xc, axis=1)
    assert [one[i] for i in range(len(probes))] == pytest.approx(list(want), rel=1e-9)


def test_basis_rejects_ragged_or_null_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "id long, v array<double>")
    with pytest.raises(ValueError):
        basis_fit(df, "v")
    df = spark.createDataFrame([(1, [1.0, None]), (2, [1.0, 2.0])], "id long, v array<double>")
    with pytest.raises(ValueError):
        basis_fit(df, "v")


def test_missing_numbers_are_found_without_a_lambda_for_each(spark, monkeypatch):
    monkeypatch.setattr(basis_module.F, "exists", None)
    nan = float("nan")
    for rows in ([[nan], [1.0]], [[1.0, 2.0], [3.0, nan]], [[1.0, None], [1.0, 2.0]], [None, [1.0, 2.0]], [[1.0, 2.0], [1.0, None, 3.0]]):
        with pytest.raises(ValueError, match="null or NaN"):
            basis_module.checked_mean(spark.createDataFrame([(r,) for r in rows], "v array<double>"), "v")
    width, mean, n = basis_module.checked_mean(_frame(spark, [[1, -0.0], [3, 0], [3, 0]], parts=2), "v")
    assert (width, mean.tolist(), n) == (2, [pytest.approx(7 / 3), 0.0], 3)


def test_factors_merge_without_a_shuffle(spark, monkeypatch):
    plans, store = [], basis_module.materialize
    monkeypatch.setattr(basis_module, "materialize", lambda df: plans.append(df._jdf.queryExecution().toString()) or store(df))
    x = np.random.default_rng(6).normal(size=(60, 4))
    # some partitions have fewer rows than the width, and some none
    df = _frame(spark, x, parts=9).where("id < 40 or id % 7 = 0")
    x = np.array([v for i, v in enumerate(x) if i < 40 or i % 7 == 0])
    r = basis_module.tsqr_r(df.repartition(21, "id"), "v", 4, x.mean(axis=0))
    assert r.shape == (4, 4) and np.allclose(r.T @ r, (x - x.mean(axis=0)).T @ (x - x.mean(axis=0)))
    assert len(plans) == 4 and not any("Exchange" in p for p in plans[1:])
    with pytest.raises(ValueError, match="empty set"):
        basis_module.tsqr_r(df.where("id < 0"), "v", 4, np.zeros(4))


def test_wide_vectors_with_few_samples_are_exact(spark):
    rng = np.random.default_rng(8)
    d = 4200
    base = rng.normal(size=(40, 3)) * [50.0, 20.0, 5.0] @ rng.normal(size=(3, d)) / math.sqrt(d)
    mat = base + rng.normal(scale=0.01, size=(40, d))
    df = _frame(spark, mat, parts=3)
    b = basis_fit(df, "v")
    _, s, vt = np.linalg.svd(mat - mat.mean(axis=0), full_matrices=False)
    keep = s >= 1e-9 * s[0]
    assert b.rank == int(keep.sum())
    assert b.sigma == pytest.approx(s[keep], rel=1e-9)
    assert np.allclose(np.abs(b.components @ vt[keep].T), np.eye(b.rank), atol=1e-6)
    assert rank_for(b, 0.95, 1) == int(np.nonzero(np.cumsum(s[keep]) / s[keep].sum() >= 0.95)[0][0] + 1)


def test_wide_path_blocks_and_orientation(spark):
    # small widths forced onto the transposed path; the last pixel block is partial
    rng = np.random.default_rng(11)
    mat = rng.normal(size=(9, 23)) * np.linspace(5, 1, 23)
    df = _frame(spark, mat, parts=4)
    wide = basis_fit(df, "v", max_width=10, block=5)
    narrow = basis_fit(df, "v")
    assert wide.sigma == pytest.approx(narrow.sigma, rel=1e-9)
    assert np.allclose(wide.components, narrow.components, atol=1e-9)
    assert np.allclose(wide.mean, narrow.mean)


def test_many_wide_vectors_have_an_exact_basis(spark, tmp_path):
    rng = np.random.default_rng(8)
    d = 60
    base = rng.normal(size=(40, 3)) * [50.0, 20.0, 5.0] @ rng.normal(size=(3, d)) / math.sqrt(d)
    mat = base + rng.normal(scale=0.01, size=(40, d))
    df = _frame(spark, mat, parts=3)
    _, s, vt = np.linalg.svd(mat - mat.mean(axis=0), full_matrices=False)
    exact = basis_fit(df, "v", max_width=30)
    assert exact.sigma == pytest.approx(s[:39], rel=1e-9) and np.allclose(exact.components, orient(vt[:39]), atol=1e-6)
    # seven blocks that meet in turn, and rows that span few dimensions
    for rows, rank in ((mat, 39), (mat[:, :3] @ rng.normal(size=(3, d)), 3)):
        _, s, vt = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)
        table = basis_tables(_frame(spark, rows, parts=3), "v", str(tmp_path / str(rank)), block_rows=6).orderBy("component").collect()
        assert [r["component"] for r in table] == list(range(1, rank + 1))
        assert [r["sigma"] for r in table] == pytest.approx(s[:rank], rel=1e-9)
        assert np.allclose([r["vector"] for r in table], orient(vt[:rank]), atol=1e-6)
    b = basis_fit_approx(df, "v", k=3)
    _, s, vt = np.linalg.svd(mat - mat.mean(axis=0), full_matrices=False)
    assert b.sigma == pytest.approx(s[:3], rel=1e-6)
    assert np.allclose(np.abs(np.sum(b.components * vt[:3], axis=1)), 1.0, atol=1e-6)


def test_many_rows_of_a_small_span_need_no_sweeps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wide_basis, "MAX_SWEEPS", 0)
    rng = np.random.default_rng(5)
    rows = 100 + rng.normal(size=(300, 11)) * 10.0 ** -np.arange(11) @ rng.normal(size=(11, 60))
    _, s, vt = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)
    keep = s >= 1e-9 * s[0]
    table = basis_tables(_frame(spark, rows, parts=5), "v", str(tmp_path / "b"), block_rows=6).orderBy("component").collect()
    assert [r["sigma"] for r in table] == pytest.approx(s[keep], rel=1e-9, abs=1e-13 * s[0])
    assert np.allclose([r["vector"] for r in table][:6], orient(vt[:6]), atol=1e-6)


def test_span_keeps_short_directions_without_a_qr_over_the_width(monkeypatch):
    rng = np.random.default_rng(5)
    lengths = np.array([1e3, 1.0, 1e-3, 1e-5, 1e-6])
    # directions a billion times shorter than the longest, repeated rows and rows of zeros
    rows = (rng.normal(size=(40, 5)) * lengths) @ np.linalg.qr(rng.normal(size=(300, 5)))[0].T
    rows = np.concatenate([rows, rows[:7], np.zeros((3, 300))])
    qr, seen = np.linalg.qr, []
    monkeypatch.setattr(np.linalg, "qr", lambda a, mode="reduced": seen.append(len(a)) or qr(a, mode=mode))
    span = wide_basis._Span(300)
    assert all(span.add(rows[i:i + 10], 5) for i in range(0, len(rows), 10))
    assert np.allclose(span.basis @ span.basis.T, np.eye(5), atol=1e-13) and max(seen) < 300
    out = np.vstack([np.vstack(b["vector"].to_numpy(zero_copy_only=False)) for b in span.batches()])
    assert np.linalg.norm(out, axis=1) == pytest.approx(np.linalg.svd(rows, compute_uv=False)[:5], rel=1e-5)
    assert not span.add(rng.normal(size=(1, 300)), 5) and len(span.basis) == 5


def test_holdout_reconstruction_matches_numpy(spark):
    from statspark.plans.reconstruction import holdout_reconstruction
    rng = np.random.default_rng(7)
    rows, k = [], 0
    # five groups of uneven size; the probe of a held-out group is its lowest
    # shot, and group 5 has two rows sharing that shot (ties go to the lower id)
    for g, size in [(1, 6), (2, 9), (3, 4), (4, 5), (5, 3)]:
        for s in range(size):
            shot = 0 if (g == 5 and s < 2) else s + 1
            rows.append((k, g, shot, [float(v) for v in rng.normal(size=6) * (1 + np.arange(6))]))
            k += 1
    df = spark.createDataFrame(rows, "id long, grp int, shot int, v array<double>").repartition(3)
    res = holdout_reconstruction(df, "id", "grp", "v", holdout_last=2, order="shot", threshold=0.9)

    train = np.array([r[3] for r in rows if r[1] <= 3])
    mean = train.mean(axis=0)
    _, s, vt = np.linalg.svd(train - mean, full_matrices=False)
    r = int(np.nonzero(np.cumsum(s) / s.sum() >= 0.9)[0][0] + 1)
    assert res.rank == r
    probes = {4: min((x for x in rows if x[1] == 4), key=lambda x: (x[2], x[0])),
              5: min((x for x in rows if x[1] == 5), key=lambda x: (x[2], x[0]))}
    got = {row["grp"]: row for row in res.errors.collect()}
    assert sorted(got) == [4, 5]
    for g, p in probes.items():
        x = np.array(p[3]) - mean
        w = vt[:r] @ x
        want = np.linalg.norm(x - vt[:r].T @ w) / np.linalg.norm(x)
        assert got[g]["id"] == p[0] and got[g]["rank"] == r
        assert got[g]["rel_error"] == pytest.approx(want, abs=1e-9)
    top = res.top.where("grp = 4").orderBy("rank").collect()
    assert len(top) == min(10, r)
    weights = [t["weight"] for t in top]
    assert weights == sorted(weights, reverse=True)


def test_basis_save_and_load_round_trip(spark, tmp_path):
    from statspark.operators.basis import Basis
    rng = np.random.default_rng(0)
    b = Basis(rng.normal(size=50), np.linspace(10, 1, 7), rng.normal(size=(7, 50)), 12)
    b.save(spark, str(tmp_path / "b"))
    got = Basis.load(spark, str(tmp_path / "b"))
    assert np.array_equal(got.mean, b.mean) and np.array_equal(got.sigma, b.sigma)
    assert np.array_equal(got.components, b.components) and got.n_samples == 12
    empty = Basis(np.zeros(3), np.zeros(0), np.zeros((0, 3)), 0)
    empty.save(spark, str(tmp_path / "e"))
    assert Basis.load(spark, str(tmp_path / "e")).components.shape == (0, 3)


def test_every_pair_of_blocks_meets_once():
    for n in range(1, 10):
        met = [tuple(b for b in range(n) if lower[b] == x) for lower in pairings(n) for x in set(lower)]
        pairs = [m for m in met if len(m) == 2]
        assert len(pairs) == len(set(pairs)) == n * (n - 1) // 2 and all(len(m) <= 2 for m in met)


def test_nearest_centre_in_blocks_with_ties(spark):
    rng = np.random.default_rng(3)
    points, rows = rng.integers(0, 4, size=(60, 3)).astype(float), rng.integers(0, 4, size=(200, 3)).astype(float)
    centres = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "c int, p array<double>").repartition(3)
    df = _frame(spark, rows, parts=4)
    want = {i: (int(d.argmin()), float(np.sqrt(d.min()))) for i, d in enumerate(((rows[:, None] - points) ** 2).sum(axis=2))}
    for size in (1 << 20, 40):
        got = {r["id"]: (r["c"], r["distance"]) for r in nearest_centres(df, "id", "v", centres, "c", "p", size).collect()}
        assert got == want
    assert nearest_centres(df, "id", "v", centres.limit(0), "c", "p").count() == 0


def test_only_the_nearest_centres_are_measured_exactly(monkeypatch):
    monkeypatch.setattr(nearest, "PIECE_VALUES", 1000)
    rng = np.random.default_rng(4)
    # far from zero, centres 1e-3 apart differ less than products can tell
    points = np.concatenate([1e7 + rng.normal(size=(30, 5)) * 1e-3, rng.normal(size=(70, 5))])
    points[90] = points[80]
    rows = np.concatenate([1e7 + rng.normal(size=(20, 5)) * 1e-3, rng.normal(size=(20, 5)), points[[90, 5]], np.full((1, 5), np.nan)])
    names, measured, where = pa.array(range(100, 200)), [], np.flatnonzero
    monkeypatch.setattr(np, "flatnonzero", lambda a: measured.append(int(a.sum())) or where(a))
    run = nearest._nearest("id", "v", "c", SimpleNamespace(value=(names, points)))
    found = pa.Table.from_batches(run(iter([pa.record_batch({"id": range(len(rows)), "v": list(rows)})]))).to_pydict()
    want = [((points - v) ** 2).sum(axis=1) for v in rows]
    assert found["c"] == [100 + int(d.argmin()) for d in want] and found["c"][40] == 180
    assert np.array_equal(found["squared"], [d[d.argmin()] for d in want], equal_nan=True)
    measured.clear()
    run = nearest._nearest("id", "v", "c", SimpleNamespace(value=(names[30:], points[30:])))
    list(run(iter([pa.record_batch({"id": range(20), "v": list(rows[20:40])})])))
    assert len(measured) == 20 and max(measured) <= 2


def test_nearest_subjects_store_pixels_once(spark, tmp_path, monkeypatch):
    rng, rows = np.random.default_rng(9), []
    for subject in (1, 2, 3):
        rows += [(10 * subject + i, subject, i, 2, 2, (100.0 * subject + rng.normal(size=4)).tolist()) for i in range(6)]
    # copies, and images without or with too few pixels, do not count
    rows += [rows[0], rows[4], (7, 1, 0, 2, 2, None), (8, 1, 0, 2, 2, [1.0]), (9, 4, 0, 2, 2, None)]
    spark.createDataFrame(rows, "image_id long, subject_id int, shot_no int, height int, width int, pixels array<double>"
                          ).write.parquet(str(tmp_path / "face_images.parquet"))
    stored, store = [], faces.materialize
    monkeypatch.setattr(faces, "materialize", lambda df: stored.append(df.columns) or store(df))
    found = faces.face_subject_nearest(spark, str(tmp_path)).orderBy("image_id").collect()
    assert [(r["image_id"], r["subject_id"], r["nearest_subject"], r["accuracy"]) for r in found] == [(14, 1, 1, 1.0), (24, 2, 2, 1.0), (34, 3, 3, 1.0)]
    assert sum("pixels" in columns for columns in stored) == 1


def test_weight_columns_and_nearest_subjects_match_numpy(spark, sf01):
    images = sorted(faces.valid_images(spark, sf01).collect(), key=lambda r: (r["subject_id"], r["shot_no"], r["image_id"]))
    x, subject = np.array([r["pixels"] for r in images]), np.array([r["subject_id"] for r in images])
    last = sorted(set(subject))[-2:]

    def weights(train, k=None):
        mean = x[train].mean(axis=0)
        _, s, vt = np.linalg.svd(x[train] - mean, full_matrices=False)
        k = k or int(np.argmax(np.cumsum(s) / s.sum() >= 0.95)) + 1
        return (x - mean) @ orient(vt[:k]).T

    got = {r["image_id"]: r for r in faces.face_weight_columns(spark, sf01).collect()}
    for r, w in zip(images, weights(~np.isin(subject, last), 10)):
        assert [got[r["image_id"]][f"x{i + 1}"] for i in range(10)] == pytest.approx(w, abs=1e-6)

    place = np.array([np.sum(subject[:i] == s) for i, s in enumerate(subject)])
    held = place % 5 == 4
    w, names = weights(~held), np.array(sorted(set(subject)))
    points = np.array([w[~held & (subject == s)].mean(axis=0) for s in names])
    found = {r["image_id"]: r for r in faces.face_subject_nearest(spark, sf01).collect()}
    assert len(found) == held.sum()
    right = []
    for i in np.flatnonzero(held):
        d, r = np.linalg.norm(points - w[i], axis=1), found[images[i]["image_id"]]
        assert r["nearest_subject"] == names[d.argmin()] and r["distance"] == pytest.approx(d.min())
        right.append(r["correct"])
        assert r["correct"] == (names[d.argmin()] == subject[i])
    assert [r["accuracy"] for r in found.values()] == pytest.approx([np.mean(right)] * len(found))


def test_fit_takes_large_batches_in_pieces(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_VALUES", 200)
    monkeypatch.setattr(basis_module, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    qr, seen = np.linalg.qr, []
    monkeypatch.setattr(np.linalg, "qr", lambda a, mode="reduced": seen.append(len(a)) or qr(a, mode=mode))
    x = np.random.default_rng(1).normal(size=(500, 4))
    r = np.vstack(list(basis_module._partition_r("v", 4, np.zeros(4))(iter([pd.DataFrame({"v": list(x)})])))[0]["vals"])
    assert np.allclose(r.T @ r, x.T @ x) and max(seen) <= 50 + 4


def test_reconstruction_takes_large_batches_in_pieces(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_VALUES", 200)
    x = np.random.default_rng(2).normal(size=(500, 4))
    run = basis_module._project_batches("v", ["id"], SimpleNamespace(value=(np.ones(4), np.eye(4))), 2, "reconstruct")
    out = list(run(iter([pd.DataFrame({"id": range(500), "v": list(x)})])))
    assert [len(pdf) for pdf in out] == [50] * 10
    assert np.allclose(np.vstack(pd.concat(out)["reconstruction"]), (x - 1) * [1, 1, 0, 0])
