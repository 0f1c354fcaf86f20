"""Scalar column functions on small rows built here, odd values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from statspark.functions.scalar import (
    abs_deviation,
    binarize,
    column_major_from_row_major,
    hoeffding_bound,
    linear_score,
    normal_cdf,
    parse_timestamp,
    rescale_pixels,
    round_half_even,
    sign_class,
    time_parts,
)


def test_parse_timestamp_accepts_padding_and_spaces_only(spark):
    texts = ["2015-2-4 7:5:0", " 2026-02-04 07:05:09 ", "2026-2-4 7:5:0 sensor restarted", "NA", None,
             "2026-13-01 00:00:00", "2026-02-30 10:00:00", "", "2026/02/04 07:05:00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, date string")
    out = time_parts(df.withColumn("ts", parse_timestamp("date")), "ts").orderBy("i").collect()
    assert (out[0]["day"], out[0]["hour"], out[0]["minute"], out[0]["second"]) == (4.0, 7.0, 5.0, 0.0)
    assert str(out[1]["ts"]) == "2026-02-04 07:05:09"
    assert out[1]["second"] == 9.0
    for r in out[2:]:
        assert r["ts"] is None and r["day"] is None and r["second"] is None


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (0.0625,), (-2.5,), (None,)], "x double")
    got = df.select(round_half_even("x").alias("r0"), round_half_even("x", 3).alias("r3")).collect()
    assert [r["r0"] for r in got[:4]] == [2.0, 4.0, 0.0, -2.0]
    assert got[2]["r3"] == 0.062
    assert got[4]["r0"] is None


def test_binarize_threshold_and_nan(spark):
    df = spark.createDataFrame([(0.5,), (0.49,), (float("nan"),), (None,)], "x double")
    got = df.select(binarize("x", 0.5, True).alias("inc"), binarize("x", 0.5, False).alias("exc")).collect()
    assert [(r["inc"], r["exc"]) for r in got] == [(1, 0), (0, 0), (None, None), (None, None)]


def test_hoeffding_bound_values(spark):
    df = spark.createDataFrame([(0.0, 1000), (0.05, 1000)], "eps double, n long")
    got = [r[0] for r in df.select(hoeffding_bound("eps", "n")).collect()]
    assert got[0] == 2.0
    assert got[1] == pytest.approx(0.013476, abs=5e-7)


def test_normal_cdf_matches_erf(spark):
    xs = [i / 8.0 for i in range(-80, 81)] + [-38.0, 38.0, 7.07, -7.08, 1e-9]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "x double")
    got = df.select("x", normal_cdf("x").alias("p")).collect()
    for r in got:
        if r["x"] is None:
            assert r["p"] is None
            continue
        want = 0.5 * math.erfc(-r["x"] / math.sqrt(2.0))
        assert r["p"] == pytest.approx(want, rel=1e-12, abs=1e-15)


def test_linear_score_sign_and_deviation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (0.5, 0.0), (-3.0, 1.0)], "a double, b double")
    s = linear_score(["a", "b"], [2.0, 1.0], 1.0)
    got = df.select(s.alias("s"), sign_class(s).alias("c1"), sign_class(s, 0).alias("c0"),
                    abs_deviation("a", 0.5).alias("d")).collect()
    assert [r["s"] for r in got] == [3.0, 0.0, -6.0]
    assert [r["c1"] for r in got] == [1, 1, -1]
    assert [r["c0"] for r in got] == [1, 0, -1]
    assert [r["d"] for r in got] == [0.5, 0.0, 3.5]


def test_column_major_from_row_major(spark):
    df = spark.createDataFrame([([10.0, 20.0, 30.0, 40.0, 50.0, 60.0], 2, 3)], "px array<double>, h int, w int")
    got = df.select(column_major_from_row_major("px", "h", "w")).first()[0]
    assert got == [10.0, 40.0, 20.0, 50.0, 30.0, 60.0]


def test_rescale_pixels_rounds_half_even_and_caps(spark):
    df = spark.createDataFrame([([2.5 / 255, 3.5 / 255, 1.0, 1.2],)], "g array<double>")
    got = df.select(rescale_pixels("g", 255.0, 255.0).alias("a"), rescale_pixels("g", 2000.0, None).alias("b")).first()
    assert got["a"] == [2.0, 4.0, 255.0, 255.0]
    assert got["b"][2] == 2000.0 and got["b"][3] == 2400.0


def test_functions_stay_in_the_jvm(spark):
    df = spark.range(3).select(F.col("id").cast("double").alias("x"))
    plan = df.select(normal_cdf("x"), round_half_even("x", 2), binarize("x"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_parse_timestamp_rejects_second_60_and_trailing_newlines(spark):
    rows = [("2026-2-4 7:5:60",), ("2026-2-4 7:5:59\n",), ("2026-2-4 7:5:59",)]
    found = spark.createDataFrame(rows, "date string").select(parse_timestamp("date").isNotNull().alias("ok")).collect()
    assert [r["ok"] for r in found] == [False, False, True]
