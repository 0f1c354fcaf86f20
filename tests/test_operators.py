"""Preparation, split, metric, pick, curve and join operators on rows built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from statspark.operators.cleaning import any_null, dedupe, split_quarantine, write_clean_and_quarantine
from statspark.operators.curves import exceedance_curve, histogram
from statspark.operators.joins import (
    assign_groups,
    global_row_number,
    lookup_components,
    running_sum,
    storage_index,
)
from statspark.operators.metrics import accuracy, class_balance, feature_extent, miss_report
from statspark.operators.picks import pick_all, pick_first, pick_min, pick_random, unit_rates
from statspark.operators.prepare import (
    drop_columns,
    expand_features,
    formula_features,
    recode_label,
    stack_rows,
)
from statspark.operators.split import part_sizes, split_by_group, split_train_test, split_train_val_test


def test_miss_report_counts_zero_class_as_miss(spark):
    df = spark.createDataFrame([(-1, -1), (-1, 1), (1, 0)], "label int, pred int")
    r = miss_report(df, "pred", "label").first()
    assert (r["n_rows"], r["miss_neg"], r["miss_pos"], r["accuracy"]) == (3, 0.333, 0.333, 0.334)
    assert accuracy(df, "pred", "label").first()["accuracy"] == pytest.approx(1 / 3)


def test_miss_report_rejects_other_labels(spark):
    df = spark.createDataFrame([(0, 1), (1, 1)], "label int, pred int")
    with pytest.raises(Exception, match="labels of -1 and"):
        miss_report(df, "pred", "label").collect()


def test_accuracy_skips_null_pairs(spark):
    df = spark.createDataFrame([(1, 1), (None, 1), (1, None), (-1, 1)], "label int, pred int")
    r = accuracy(df, "pred", "label").first()
    assert (r["n_rows"], r["accuracy"]) == (2, 0.5)


def test_class_balance_keeps_absent_class(spark):
    df = spark.createDataFrame([(0,)] * 15 + [(0,)], "label int")
    rows = {r["label"]: (r["n"], r["share"]) for r in class_balance(df, "label", classes=(0, 1)).collect()}
    assert rows == {0: (16, 1.0), 1: (0, 0.0)}
    df = spark.createDataFrame([(1,)] + [(0,)] * 15, "label int")
    rows = {r["label"]: r["share"] for r in class_balance(df, "label").collect()}
    assert rows == {1: 0.062, 0: 0.938}


def test_feature_extent(spark):
    df = spark.createDataFrame([(1.0, -2.0), (3.0, 5.0)], "a double, b double")
    got = {r["feature"]: (r["lo"], r["hi"]) for r in feature_extent(df, ["a", "b"]).collect()}
    assert got == {"a": (-9.0, 13.0), "b": (-12.0, 15.0)}


def test_drop_recode_expand_stack(spark):
    df = spark.createDataFrame([(1, 0, [1.0, 2.0]), (2, 1, [3.0, 4.0]), (3, 7, [5.0, 6.0])],
                               "id int, label int, v array<double>")
    with pytest.raises(ValueError):
        drop_columns(df, ["nope"])
    assert drop_columns(df, ["v"]).columns == ["id", "label"]
    assert [r["label"] for r in recode_label(df, "label").orderBy("id").collect()] == [-1, 1, 7]
    assert expand_features(df, "v", 2).orderBy("id").first()[3:] == (1.0, 2.0)
    probes = spark.createDataFrame([(9,), (9,)], "id int")
    stacked = stack_rows(df.select("id", "label"), probes)
    assert stacked.count() == 5 and stacked.where(F.col("label").isNull()).count() == 2


def test_formula_is_validated_before_reading(spark):
    df = spark.createDataFrame([(1, 0.5, 1.5, 1)], "note_id long, a double, b double, label int")
    out = formula_features(df, "label ~ b + a", key="note_id").first()
    assert (out["response"], out["features"]) == (1.0, [1.5, 0.5])
    for bad in ["label ~ a + label", "label ~ a + missing", "Label ~ a", "label ~ a * b", "label a"]:
        with pytest.raises(ValueError):
            formula_features(df, bad)


def test_dedupe_and_quarantine_put_every_key_on_one_side(spark):
    rows = [(1, 1.0), (1, 1.0), (2, None), (3, 2.0), (2, None)]
    df = spark.createDataFrame(rows, "k long, v double")
    clean, bad = split_quarantine(dedupe(df, "k"), [("missing value", any_null(["v"]))])
    assert sorted(r["k"] for r in clean.collect()) == [1, 3]
    assert [(r["k"], r["reason"]) for r in bad.collect()] == [(2, "missing value")]


def test_part_sizes_round_half_even():
    assert part_sizes(10, (0.8, 0.2)) == [8, 2]
    assert part_sizes(10, (0.7, 0.2, 0.1)) == [7, 2, 1]
    assert part_sizes(5, (0.5, 0.5)) == [2, 3]


@pytest.mark.parametrize("n", [1, 10, 997, 30_000])
def test_split_sizes_exact_and_independent_of_partitioning(spark, n):
    keys = spark.range(1, n + 1).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in split_train_val_test(keys.repartition(1), "k").collect()}
    b = {r["k"]: r["split"] for r in split_train_val_test(keys.repartition(7, "k"), "k").collect()}
    assert a == b and len(a) == n
    sizes = part_sizes(n, (0.7, 0.2, 0.1))
    assert [sum(1 for v in a.values() if v == s) for s in ("train", "val", "test")] == sizes
    two = {r["k"]: r["split"] for r in split_train_test(keys, "k").collect()}
    assert sum(1 for v in two.values() if v == "train") == round(0.8 * n)


def test_split_seed_changes_membership_and_order_split_keeps_order(spark):
    keys = spark.range(1, 101).withColumnRenamed("id", "k")
    s1 = {r["k"] for r in split_train_test(keys, "k", seed=123).where("split = 'train'").collect()}
    s2 = {r["k"] for r in split_train_test(keys, "k", seed=7).where("split = 'train'").collect()}
    assert s1 != s2
    ordered = split_train_val_test(keys, "k", shuffle=False).collect()
    got = {r["k"]: r["split"] for r in ordered}
    assert all(got[k] == "train" for k in range(1, 71))
    assert all(got[k] == "val" for k in range(71, 91))
    assert all(got[k] == "test" for k in range(91, 101))


def test_split_by_group_holds_out_last_groups(spark):
    df = spark.createDataFrame([(i, g) for i, g in enumerate([5, 5, 1, 9, 9, 3, 1])], "id int, g int")
    got = {r["id"]: r["split"] for r in split_by_group(df, "g", 2).collect()}
    assert got == {0: "holdout", 1: "holdout", 2: "train", 3: "holdout", 4: "holdout", 5: "train", 6: "train"}


def test_assign_groups_from_run_lengths(spark):
    pos = spark.range(1, 7).withColumnRenamed("id", "position")
    sizes = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "group_no int, size long")
    got = [r["group_no"] for r in assign_groups(pos, "position", sizes, bucket_rows=2).orderBy("position").collect()]
    assert got == [1, 1, 2, 2, 2, 3]


def test_global_row_number_matches_sort(spark):
    rnd = random.Random(3)
    vals = [(rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(vals, "a int, b int").repartition(5)
    got = [(r["a"], r["b"]) for r in global_row_number(df, ["a", "b"]).orderBy("position").collect()]
    assert got == sorted(vals)


def test_lookup_components_rounds_weights(spark):
    top = spark.createDataFrame([(1, 1, 2, 0.25), (1, 2, 1, -0.35)], "image_id int, rank int, component int, weight double")
    basis = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "component int, vector array<double>")
    got = {r["component"]: (r["weight"], r["vector"]) for r in lookup_components(top, basis).collect()}
    assert got == {2: (0.2, [0.0, 1.0]), 1: (-0.4, [1.0, 0.0])}


def test_lookup_components_without_broadcast(spark, monkeypatch):
    from statspark.operators import joins
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1)
    top = spark.createDataFrame([(1, 1, 2, 0.25), (2, 1, 2, 1.25)], "image_id int, rank int, component int, weight double")
    basis = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.5, 0.5])],
                                  "component int, vector array<double>")
    got = sorted((r["image_id"], r["component"], r["weight"], r["vector"])
                 for r in lookup_components(top, basis).collect())
    assert got == [(1, 2, 0.2, [0.0, 1.0]), (2, 2, 1.2, [0.0, 1.0])]


def _trial_rows():
    # two runs of three units with four trials each; successes 2,1,1 and 3,2,0
    rows = []
    for run, succ in ((1, (2, 1, 1)), (2, (3, 2, 0))):
        for unit, s in enumerate(succ, start=1):
            for j in range(4):
                rows.append((run, unit, 1 if j < s else 0))
    rows.append((2, 4, None))  # a unit whose only trial has no outcome
    return rows


def test_unit_rates_and_picks(spark):
    trials = spark.createDataFrame(_trial_rows(), "run_id long, unit_id long, outcome int")
    units = unit_rates(trials)
    assert units.count() == 6
    first = {r["run_id"]: (r["unit_id"], r["rate"]) for r in pick_first(units, "run_id", "unit_id", ["unit_id", "rate"]).collect()}
    low = {r["run_id"]: (r["unit_id"], r["rate"]) for r in pick_min(units, "run_id", "rate", "unit_id", ["unit_id", "rate"]).collect()}
    assert first == {1: (1, 0.5), 2: (1, 0.75)}
    assert low == {1: (2, 0.25), 2: (3, 0.0)}
    both = pick_all(units).collect()
    assert {r["run_id"]: r["min"]["unit_id"] for r in both} == {1: 2, 2: 3}


def test_exceedance_of_fixture_picks(spark):
    picks = spark.createDataFrame([("first", 0.0), ("first", 0.25), ("min", 0.25), ("min", 0.5)],
                                  "strategy string, dev double")
    curve = exceedance_curve(picks, "dev", by=["strategy"], hi=0.5, points=3).collect()
    got = {(r["strategy"], r["eps"]): r["exceedance"] for r in curve}
    assert [got[("first", e)] for e in (0.0, 0.25, 0.5)] == [0.5, 0.0, 0.0]
    assert [got[("min", e)] for e in (0.0, 0.25, 0.5)] == [1.0, 0.5, 0.0]


def test_exceedance_matches_brute_force_on_grid_ties(spark):
    rnd = random.Random(11)
    devs = [abs(rnd.randint(0, 40) / 40 - 0.5) for _ in range(300)] + [0.075 * i / 999 for i in range(0, 1000, 37)]
    devs += [0.0, 0.075, 0.2, None]
    df = spark.createDataFrame([(d,) for d in devs], "dev double")
    curve = {r["i"]: r["exceedance"] for r in exceedance_curve(df, "dev").collect()}
    present = [d for d in devs if d is not None]
    for i in range(0, 1000, 1):
        eps = 0.075 * i / 999
        want = sum(1 for d in present if d > eps) / len(present)
        assert curve[i] == pytest.approx(want, abs=1e-15), i


def test_histogram_bins_edges_and_constant_series(spark):
    vals = [("a", float(v)) for v in (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11)] + [("c", 0.3)] * 3 + [("a", None)]
    df = spark.createDataFrame(vals, "s string, v double")
    out = histogram(df, "v", "s", bins=11).orderBy("s", "bin").collect()
    a = [r for r in out if r["s"] == "a"]
    c = [r for r in out if r["s"] == "c"]
    assert len(a) == 11 and sum(r["n"] for r in a) == 12
    assert a[-1]["hi"] == 11.0 and a[-1]["n"] == 2
    assert a[0]["lo"] == 0.0 and a[0]["n"] == 1
    assert [(r["bin"], r["lo"], r["hi"], r["n"]) for r in c] == [(1, 0.3, 0.3, 3)]


def test_pick_random_is_repeatable_uniform_and_valid(spark):
    units = spark.createDataFrame([(g, u, float(u)) for g in range(2000) for u in range(1, 5)],
                                  "run_id long, unit_id long, rate double")
    a = {r["run_id"]: r["unit_id"] for r in pick_random(units, "run_id", "unit_id", ["unit_id"], seed=1234).collect()}
    b = {r["run_id"]: r["unit_id"] for r in pick_random(units.repartition(3), "run_id", "unit_id", ["unit_id"], seed=1234).collect()}
    assert a == b and len(a) == 2000
    counts = [sum(1 for v in a.values() if v == u) for u in range(1, 5)]
    assert all(400 < c < 600 for c in counts), counts


def test_running_sum_matches_cumsum_across_partitions(spark):
    rng = random.Random(5)
    vals = [(g, rng.choice([0, 1, 2, 7, 1000])) for g in rng.sample(range(10_000), 300)]
    df = spark.createDataFrame(vals, "g int, v long").repartition(7)
    want, total = {}, 0
    for g, v in sorted(vals):
        total += v
        want[g] = total
    for parts in ("2", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = {r["g"]: r["s"] for r in running_sum(df, ["g"], "v", "s").collect()}
        assert got == want
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_positions_keep_every_wide_row_when_written(spark):
    # wide, incompressible rows: at run time a shuffle read of the whole rows
    # is split into more partitions than one of the keys alone, and no row
    # may be lost or repeated
    import numpy as np
    from statspark.session import materialize
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=1500).tolist()) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v array<double>").repartition(8)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        numbered = materialize(global_row_number(df, ["id"], "pos"))
        got = sorted((r["id"], r["pos"]) for r in numbered.select("id", "pos").collect())
        assert got == [(i, i + 1) for i in range(200)]
        indexed = materialize(storage_index(df, "i"))
        got_i = sorted(r["i"] for r in indexed.select("i").collect())
        assert got_i == list(range(200))
        assert indexed.select("id").distinct().count() == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_write_clean_and_quarantine_puts_each_key_on_one_side(spark, tmp_path):
    rows = [(1, 2.0, "a"), (1, 2.0, "a"), (2, None, "b"), (3, 5.0, None), (4, None, None)]
    df = dedupe(spark.createDataFrame(rows, "k int, v double, t string"), "k")
    checks = [("missing value", any_null(["v"])), ("missing text", any_null(["t"]))]
    clean = write_clean_and_quarantine(df, checks, str(tmp_path / "out"), ["k", "v"])
    assert clean.columns == ["k", "v"]
    assert sorted(map(tuple, clean.collect())) == [(1, 2.0)]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert sorted((r["k"], r["reason"]) for r in bad.collect()) == [
        (2, "missing value"), (3, "missing text"), (4, "missing value")]
