"""Separating planes and the rows that rule one out, checked in exact fractions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from statspark.models.separability import separate, widest_margin
from statspark.plans import banknote, occupancy
from statspark.plans.separability import linear_separability


def signed_points(x, y):
    return [[int(s) * Fraction(float(v)) for v in (*row, -1.0)] for row, s in zip(x, y)]


def check(x, y, keys, found):
    """The plane has every row on its side, or the witness rows have no plane of their own."""
    if found.witness is None:
        assert (y * (x @ np.array(found.weights) - found.offset) > 0).all()
    else:
        assert len(found.witness) <= x.shape[1] + 2
        own = np.isin(keys, found.witness)
        assert own.sum() == len(found.witness)
        assert widest_margin(signed_points(x[own], y[own]), [Fraction(1)] * (x.shape[1] + 1))[0] == 0


@pytest.mark.parametrize("gap", [-0.5, 0.0, 1e-6, 0.3])
@pytest.mark.parametrize("d", [1, 2, 4])
def test_random_classes_around_a_plane(spark, gap, d):
    rng = np.random.default_rng(d)
    x, w = rng.normal(size=(400, d)), rng.normal(size=d)
    y = np.where(x @ w > 0.2, 1, -1)
    x = x + gap * y[:, None] * w / (w @ w)
    df = spark.createDataFrame([(i, int(s), *map(float, r)) for i, (r, s) in enumerate(zip(x, y))],
                               "k long, y int, " + ", ".join(f"f{j} double" for j in range(d)))
    found = separate(df, "k", [f"f{j}" for j in range(d)], "y", rows_per_pass=8)
    assert found.n_rows == 400 and (found.witness is None) == (gap >= 0)
    check(x, y, np.arange(400), found)


def test_equal_rows_of_both_classes_and_single_classes(spark):
    def run(rows):
        return separate(spark.createDataFrame(rows, "k long, y int, a double, b double"), "k", ["a", "b"], "y")
    assert run([(1, 1, 2.0, 3.0), (2, -1, 2.0, 3.0), (3, 1, 9.0, 9.0)]).witness == (1, 2)
    # four corners of a square, equal ones opposite
    assert run([(1, 1, 0.0, 0.0), (2, 1, 1.0, 1.0), (3, -1, 0.0, 1.0), (4, -1, 1.0, 0.0)]).witness == (1, 2, 3, 4)
    one = run([(1, -1, 5.0, 5.0), (2, -1, 6.0, 5.0)])
    assert one.witness is None and all(one.weights[0] * a + one.weights[1] * 5 < one.offset for a in (5, 6))
    assert run([]).n_rows == 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_answers_for_notes_and_readings_are_proved(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    for r in linear_separability(spark, data_dir).collect():
        module, features = (banknote, banknote.FEATURES) if r["dataset"] == "banknotes" else (occupancy, occupancy.SENSORS)
        table = "banknote_measures" if module is banknote else "occupancy_readings"
        raw = spark.read.parquet(f"{data_dir}/{table}.parquet").select(module.KEY, *features, module.LABEL)
        rows = raw.toPandas().drop_duplicates(module.KEY).dropna()
        assert r["n_rows"] == len(rows) and r["separable"] == (r["witness"] is None)
        check(rows[list(features)].to_numpy(), rows[module.LABEL].to_numpy() * 2 - 1, rows[module.KEY].to_numpy(), r)
