"""Streaming jobs: a restart in the middle of the input loses and doubles nothing.

The input table is cut into several parquet files in delivery order.  The
query first sees only the early files, stops, and is restarted after the
rest arrive; some trials and readings are delivered again in a later file.
The final result must equal the batch job over the whole table.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from statspark.plans import occupancy, trials
from statspark.streaming import coin_audit, face_basis, occupancy_scoring, trial_rates
from tests.compare import _norm


def _cut_into_files(spark, df, order, folder, pieces):
    """Write ``df`` as ``pieces`` files in ``order``, plus a file of re-sent rows at the end."""
    ranked = df.withColumn("__piece", F.ntile(pieces).over(Window.orderBy(*order)))
    names = []
    for p in range(1, pieces + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        ranked.where(F.col("__piece") == p).drop("__piece").coalesce(1).write.parquet(path)
        names.append(path)
    resent = df.sample(fraction=0.05, seed=3).coalesce(1)
    path = os.path.join(folder, f"part-{pieces + 1:03d}")
    resent.write.parquet(path)
    names.append(path)
    return names


def _stage(names, upto, inbox):
    """Link the first ``upto`` written pieces into the folder the stream reads."""
    for src in names[:upto]:
        for f in sorted(os.listdir(src)):
            if f.endswith(".parquet"):
                target = os.path.join(inbox, f"{os.path.basename(src)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(src, f), target)


def _rows(df, cols):
    return sorted(tuple(_norm(v, 12) for v in r) for r in df.select(*cols).collect())


def test_trial_rates_resume_after_stop(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    raw = spark.read.parquet(f"{sf001}/coin_trials.parquet")
    names = _cut_into_files(spark, raw, ["received_at", "trial_id"], os.path.join(scratch, "pieces"), 4)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out = os.path.join(scratch, "out")
    _stage(names, 2, inbox)
    trial_rates.run_unit_rates(spark, inbox, out, max_files_per_trigger=1)
    _stage(names, len(names), inbox)
    got = trial_rates.run_unit_rates(spark, inbox, out, max_files_per_trigger=1)
    want = trials.trial_unit_rates(spark, sf001)
    cols = ["run_id", "unit_id", "n_trials", "n_success", "rate"]
    assert _rows(got, cols) == _rows(want, cols)
    # a third start with nothing new changes nothing
    again = trial_rates.run_unit_rates(spark, inbox, out, max_files_per_trigger=1)
    assert _rows(again, cols) == _rows(want, cols)


def test_audit_stream_equals_batch_audit(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    raw = spark.read.parquet(f"{sf001}/coin_trials.parquet")
    names = _cut_into_files(spark, raw, ["received_at", "trial_id"], os.path.join(scratch, "pieces"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out = os.path.join(scratch, "out")
    runs = trials.run_rates(spark, sf001)
    _stage(names, 1, inbox)
    coin_audit.run_audit(spark, inbox, runs, out, max_files_per_trigger=1)
    _stage(names, len(names), inbox)
    got = coin_audit.run_audit(spark, inbox, runs, out, max_files_per_trigger=1)
    want = trials.coin_concentration_audit(spark, sf001)
    cols = ["eps", "first_exceedance", "random_exceedance", "min_exceedance", "bound"]
    assert _rows(got, cols) == _rows(want, cols)


def test_scoring_stream_resume_after_stop(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    raw = spark.read.parquet(f"{sf001}/occupancy_readings.parquet")
    names = _cut_into_files(spark, raw, ["source_file", "row_no", "reading_id"], os.path.join(scratch, "pieces"), 4)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out = os.path.join(scratch, "out")
    _stage(names, 2, inbox)
    occupancy_scoring.run_scoring(spark, inbox, out, max_files_per_trigger=1)
    _stage(names, len(names), inbox)
    got = occupancy_scoring.run_scoring(spark, inbox, out, max_files_per_trigger=1)
    assert got.count() == got.select("reading_id").distinct().count()
    want = {}
    for r in occupancy.clean_readings(spark, sf001).collect():
        score = 0.01 * r["light"] + 0.002 * r["co2"] - 3.4
        want[r["reading_id"]] = (r["room_id"], r["ts"], score, 1 if score >= 0 else -1,
                                 1 if r["occupancy"] == 1 else -1)
    rows = {r["reading_id"]: tuple(r)[1:] for r in got.collect()}
    assert rows.keys() == want.keys()
    for k, (room, ts, score, pred, truth) in want.items():
        g = rows[k]
        assert (g[0], g[1], g[3], g[4]) == (room, ts, pred, truth) and abs(g[2] - score) < 1e-9


def test_face_basis_resumes_and_equals_one_fit(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    raw = spark.read.parquet(f"{sf001}/face_images.parquet")
    names = _cut_into_files(spark, raw, ["image_id"], os.path.join(scratch, "pieces"), 3)
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    os.makedirs(inbox)
    _stage(names, 1, inbox)
    early = face_basis.run_basis(spark, inbox, out, max_files_per_trigger=1).first()["n_images"]
    _stage(names, len(names), inbox)
    rows = face_basis.run_basis(spark, inbox, out, max_files_per_trigger=1).orderBy("component").collect()

    images = raw.toPandas().drop_duplicates("image_id").dropna(subset=["pixels"])
    x = np.vstack([p for p, h, w in zip(images["pixels"], images["height"], images["width"]) if len(p) == h * w])
    _, s, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    rank = int((s >= 1e-6 * s[0]).sum())
    assert early < len(x) and {r["n_images"] for r in rows} == {len(x)} and len(rows) == rank
    np.testing.assert_allclose([r["sigma"] for r in rows], s[:rank], rtol=1e-9)
    found = np.array([r["vector"] for r in rows])
    np.testing.assert_allclose(np.abs((found * vt[:rank]).sum(axis=1)), 1, atol=1e-6)
    assert all(v[np.argmax(np.abs(v))] > 0 for v in found)
    mean = face_basis.read_mean(spark, out).first()
    assert mean["n_images"] == len(x)
    np.testing.assert_allclose(mean["mean"], x.mean(axis=0), rtol=1e-12)
