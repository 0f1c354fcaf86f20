"""Exceedance curves and equal-width histograms in one pass over the data.

An exceedance curve gives, for every ε on a fixed grid, the share of rows
whose deviation is strictly above ε.  Instead of comparing every row with
every grid point, each row is mapped to the number of grid points strictly
below its deviation (its cell); a grouped count per cell (at most
``points + 1`` rows per series) and a reverse running sum over the grid give
the whole curve.  Rates are ratios of small integers and can sit exactly on
a grid point, so the cell is first estimated arithmetically and then
confirmed by comparing with the neighbouring grid values themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statspark.functions.scalar import epsilon_grid_value

EPS_HI = 0.075
EPS_POINTS = 1000


def epsilon_grid(spark: SparkSession, hi: float = EPS_HI, points: int = EPS_POINTS) -> DataFrame:
    """``(i, eps)`` for ``eps = hi·i/(points − 1)``, ``i = 0..points − 1``."""
    return spark.range(points).select(F.col("id").cast("int").alias("i")).withColumn(
        "eps", epsilon_grid_value("i", hi, points))


def grid_cell(dev: Column | str, hi: float = EPS_HI, points: int = EPS_POINTS) -> Column:
    """Number of grid points strictly below ``dev`` (0..points); null stays null."""
    d = F.col(dev) if isinstance(dev, str) else dev
    est = F.ceil(d * F.lit(float(points - 1)) / F.lit(float(hi)))
    i0 = F.least(F.greatest(est, F.lit(0)), F.lit(points)).cast("int")
    below_prev = (i0 >= 1) & (epsilon_grid_value(i0 - 1, hi, points) >= d)
    below_here = (i0 <= points - 1) & (epsilon_grid_value(i0, hi, points) < d)
    cell = F.when(below_prev, i0 - 1).when(below_here, i0 + 1).otherwise(i0)
    return F.when(d.isNull(), F.lit(None).cast("int")).otherwise(cell)


def exceedance_curve(df: DataFrame, deviation: str, by: Sequence[str] = (), hi: float = EPS_HI,
                     points: int = EPS_POINTS, count_col: str = "n", share_col: str = "exceedance") -> DataFrame:
    """Per ``by`` group and grid point: rows counted and share strictly above ε.

    Rows with a null deviation are not counted.  Output columns: ``by``,
    ``i``, ``eps``, ``count_col``, ``share_col``.
    """
    by = list(by)
    cells = (df.where(F.col(deviation).isNotNull())
             .groupBy(*by, grid_cell(deviation, hi, points).alias("cell"))
             .agg(F.count(F.lit(1)).alias("__k")))
    totals = cells.groupBy(*by).agg(F.sum("__k").alias(count_col))
    frame = totals.select(*by, count_col, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    frame = frame.withColumn("eps", epsilon_grid_value("i", hi, points))
    hits = cells.select(*by, (F.col("cell") - 1).alias("i"), "__k")
    joined = frame.join(hits, [*by, "i"], "left").fillna(0, subset=["__k"])
    w = Window.partitionBy(*by).orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *by, "i", "eps", count_col,
        (F.sum("__k").over(w) / F.col(count_col)).alias(share_col),
    )


def histogram(df: DataFrame, value: str, by: str, bins: int = 11) -> DataFrame:
    """Equal-width bin counts of ``value`` per series ``by``.

    Bins run from the series minimum to its maximum, are closed on the left
    and the last also on the right; empty bins are kept.  A constant series
    has a single bin ``[v, v]``.  Output: ``by, bin, lo, hi, n``.
    """
    v = F.col(value)
    data = df.where(v.isNotNull())
    ext = data.groupBy(by).agg(F.min(value).alias("__mn"), F.max(value).alias("__mx"))
    ext = ext.withColumns({
        "__nb": F.when(F.col("__mx") > F.col("__mn"), F.lit(bins)).otherwise(F.lit(1)),
        "__w": (F.col("__mx") - F.col("__mn")) / F.lit(float(bins)),
    })

    def edge(j: Column) -> Column:
        return F.when(j >= F.col("__nb"), F.col("__mx")).otherwise(F.col("__mn") + j.cast("double") * F.col("__w"))

    # one row of extents per series; the planner broadcasts it when its size allows
    tagged = data.join(ext, by)
    est = F.when(F.col("__nb") == 1, F.lit(1)).otherwise(
        F.floor((v - F.col("__mn")) / F.col("__w")).cast("int") + 1)
    b0 = F.least(F.greatest(est, F.lit(1)), F.col("__nb"))
    tagged = tagged.withColumn("__b0", b0)
    b = F.col("__b0")
    fixed = (F.when((b > 1) & (v < edge(b - 1)), b - 1)
             .when((b < F.col("__nb")) & (v >= edge(b)), b + 1)
             .otherwise(b))
    counts = tagged.groupBy(by, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = ext.select(by, "__mn", "__mx", "__nb", "__w",
                       F.explode(F.sequence(F.lit(1), F.col("__nb"))).alias("bin"))
    out = frame.join(counts, [by, "bin"], "left")
    jb = F.col("bin")
    return out.select(by, jb.cast("int").alias("bin"), edge(jb - 1).alias("lo"), edge(jb).alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
