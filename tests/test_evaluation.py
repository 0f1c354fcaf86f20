"""Evaluation jobs: exact sizes, shares of misses and accuracy floors."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from statspark.models.svm import svm_fit
from statspark.plans import banknote, occupancy
from statspark.plans.evaluation import learning_curve, nested_samples, new_rows_evaluation, walk_forward_evaluation


def test_rooms_are_held_out_in_turn(spark, sf01):
    rows = occupancy.occupancy_room_holdout(spark, sf01).collect()
    raw = spark.read.parquet(f"{sf01}/building_readings.parquet").toPandas().drop_duplicates("reading_id").dropna()
    sizes = raw.groupby("room_no").size().to_dict()
    assert {(r["room_no"], r["model"]) for r in rows} == {(g, m) for g in sizes for m in ("probit", "svm", "tree")}
    for r in rows:
        assert r["n_test"] == sizes[r["room_no"]] and r["n_train"] == len(raw) - r["n_test"]
        assert r["accuracy"] == pytest.approx(1 - r["miss_neg"] - r["miss_pos"]) and r["accuracy"] >= 0.88
    for m in ("probit", "svm", "tree"):
        assert np.mean([r["accuracy"] for r in rows if r["model"] == m]) >= 0.93


def test_nested_samples_hold_the_smaller_ones(spark):
    df = spark.range(101).withColumnRenamed("id", "k")
    shares = (0.125, 0.25, 0.5, 1.0)
    first = {r["k"]: r["sample"] for r in nested_samples(df.repartition(5), "k", shares).collect()}
    assert [sum(s <= i for s in first.values()) for i in range(4)] == [round(s * 101) for s in shares]
    assert first == {r["k"]: r["sample"] for r in nested_samples(df.repartition(2), "k", shares).collect()}
    assert nested_samples(df.limit(0), "k", shares).count() == 0


def test_learning_curve(spark, sf01):
    rows = {(r["share"], r["model"]): r for r in banknote.banknote_learning_curve(spark, sf01).collect()}
    n = banknote.clean_notes(spark, sf01).count()
    for (share, _), r in rows.items():
        assert r["n_train"] == round(share * round(0.8 * n)) and r["n_test"] == n - round(0.8 * n)
        assert r["bound"] == pytest.approx(2 * np.exp(-2 * (r["train_accuracy"] - r["test_accuracy"]) ** 2 * r["n_train"]))
    assert rows[1.0, "svm"]["test_accuracy"] >= 0.83 and rows[1.0, "probit"]["test_accuracy"] >= 0.83
    assert rows[1.0, "tree"]["test_accuracy"] >= 0.75 and rows[1.0, "tree"]["train_accuracy"] >= 0.95


def test_learning_curve_with_one_class_is_null(spark):
    notes = spark.range(40).select(F.col("id").alias("k"), F.rand(1).alias("x"), F.lit(1).alias("y"))
    rows = learning_curve(notes, "k", ["x"], "y", shares=(0.5, 1.0)).collect()
    assert [(r["n_train"], r["n_test"]) for r in rows] == [(16, 8)] * 3 + [(32, 8)] * 3
    assert all(r["train_accuracy"] is None and r["test_accuracy"] is None and r["bound"] is None for r in rows)


def test_penalty_search_scores_notes_by_models_that_have_not_seen_them(spark, sf01, tmp_path):
    rows = banknote.banknote_penalty_search(spark, sf01, str(tmp_path)).collect()
    notes = banknote.clean_notes(spark, sf01).toPandas()
    x, y, fold = notes[list(banknote.FEATURES)].to_numpy(), notes["label"].to_numpy() * 2.0 - 1, notes["note_id"].to_numpy() % 5
    assert [r["penalty"] for r in rows] == list(banknote.PENALTIES) and {r["n_notes"] for r in rows} == {len(y)}
    assert [r["cv_hinge"] for r in rows if r["chosen"]] == [min(r["cv_hinge"] for r in rows)]
    frame = spark.createDataFrame(notes.assign(y=y.astype(int)))
    loss = []
    for f in range(5):
        model = svm_fit(frame.where(f"note_id % 5 <> {f}"), banknote.FEATURES, "y", 0.1)
        loss += np.maximum(0, 1 - y[fold == f] * (x[fold == f] @ np.array(model.w) - model.b)).tolist()
    assert rows[3]["cv_hinge"] == pytest.approx(np.mean(loss), rel=0.05)
    saved = spark.read.parquet(str(tmp_path / "model")).first()
    assert [saved["penalty"]] == [r["penalty"] for r in rows if r["chosen"]] and len(saved["w"]) == 4


def test_rows_of_both_files_are_left_out(spark):
    rng = np.random.default_rng(2)
    rows = [(float(a), float(b), int(a + b + rng.normal(scale=0.3) > 0)) for a, b in rng.normal(size=(300, 2))]
    # made-up files: 60 rows of the first come again in the second, one of them three times, and one differs in a single column
    changed = (rows[0][0], rows[0][1], 1 - rows[0][2])
    train = spark.createDataFrame(rows[:200] + rows[:5], "a double, b double, y int")
    test = spark.createDataFrame(rows[140:] + [rows[199]] * 2 + [changed], "a double, b double, y int")
    for r in new_rows_evaluation(train, test, ["a", "b"], "y").collect():
        assert (r["n_train"], r["n_file"], r["n_shared"], r["n_test"]) == (205, 163, 62, 101)
        assert r["accuracy"] >= 0.8


def test_accuracy_by_day_counts_each_reading_once(spark, tmp_path):
    one, two = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    # made-up predictions and labels, most of them delivered twice
    predictions = [(1, one, 1), (2, one, -1), (3, one, 1), (4, two, 1)] * 2
    labels = [(1, 1), (2, 1), (9, 1), (2, 1)]
    for i, (p, q) in enumerate(((predictions, labels), (predictions[::-1], labels[::-1] + labels))):
        got = occupancy.occupancy_accuracy_by_day(
            spark.createDataFrame(p, "reading_id long, day date, prediction int"),
            spark.createDataFrame(q, "reading_id long, label int"), str(tmp_path / str(i)))
        assert sorted(map(tuple, got.collect())) == [(one, 3, 2, 1, 0.5), (two, 1, 0, 0, None)]
        assert sorted(map(tuple, spark.read.parquet(str(tmp_path / str(i) / "pairs")).collect())) == [(1, 1, 1), (2, -1, 1)]


def test_each_month_is_tested_after_training_on_earlier_ones(spark, sf01):
    rows = occupancy.occupancy_monthly_backtest(spark, sf01).collect()
    raw = spark.read.parquet(f"{sf01}/building_readings.parquet").toPandas().drop_duplicates("reading_id").dropna()
    sizes = raw.groupby(raw["measured_at"].dt.strftime("%Y-%m-01")).size().to_dict()
    months = sorted(sizes)
    assert sorted((str(r["month"]), r["model"]) for r in rows) == [(m, k) for m in months[1:] for k in ("probit", "svm", "tree")]
    for r in rows:
        assert r["n_train"] == sum(sizes[m] for m in months if m < str(r["month"])) and r["n_test"] == sizes[str(r["month"])]
        assert r["n_test"] < 100 or r["accuracy"] >= (0.85 if r["model"] == "tree" else 0.93)


def test_a_period_after_a_single_class_has_no_accuracy(spark):
    df = spark.createDataFrame([(p, float(i), 0 if p == 1 else i % 2) for p in (1, 2, 3) for i in range(20)], "p int, x double, y int")
    rows = {(r["p"], r["model"]): r for r in walk_forward_evaluation(df, "p", ["x"], "y", models=("svm",)).collect()}
    assert set(rows) == {(2, "svm"), (3, "svm")}
    assert rows[2, "svm"]["accuracy"] is None and rows[3, "svm"]["accuracy"] is not None
