"""Decide whether a plane separates two classes without error, with a proof of either answer.

Put each row as z = y·(x, −1).  A plane (w, b) separates the classes if
(w, b)·z > 0 for every row.  No plane does if and only if some weighted mean
of the z is zero, and then at most d + 2 rows are enough to show it.

The driver holds a small pool of rows and finds the plane with the widest
margin for them, or the few rows that rule out any plane, in exact fractions.
One pass over the table then looks for the rows that this plane serves worst;
they join the pool.  Only such rows ever leave the executors, some dozens per
pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statspark.functions.scalar import linear_score
from statspark.models.moments import Persisted

ROWS_PER_PASS = 64
Vector = Sequence[Fraction]


@dataclass(frozen=True)
class Separation:
    """A separating plane, or the keys of rows that no plane separates; the other is None."""
    n_rows: int
    weights: tuple[float, ...] | None
    offset: float | None
    witness: tuple[int, ...] | None


def dot(a: Vector, b: Vector) -> Fraction:
    return sum((x * y for x, y in zip(a, b)), Fraction(0))


def widest_margin(points: Sequence[Vector], bounds: Vector) -> tuple[Fraction, list[Fraction], list[int]]:
    """The largest m with v·z ≥ m for all points z and |v_j| ≤ bounds_j, such a v, and the points that decide it.

    Solved as its dual by the simplex method: weights of the points that add
    up to 1 and bring their mean as close to zero as possible.  With m = 0 the
    mean is zero, and the points returned are those with weight.
    """
    d = len(bounds)
    numbers = np.array([[float(x) for x in p] for p in points])
    unit = [[Fraction(int(i == j)) for i in range(d + 1)] for j in range(d + 1)]

    # variables 2j and 2j + 1 are what the mean lacks or exceeds in dimension j; the points follow
    def column(i: int) -> list[Fraction]:
        if i >= 2 * d:
            return [*points[i - 2 * d], Fraction(1)]
        return [x if i % 2 else -x for x in unit[i // 2]]

    def price(i: int) -> Fraction:
        return (bounds[i // 2] if i < 2 * d else Fraction(0)) - dot(duals, column(i))

    start = points[0]
    basis = [2 * j + (start[j] < 0) for j in range(d)] + [2 * d]
    signs = [1 if x < 0 else -1 for x in start]
    inverse = [[s * x for x in unit[j][:d]] + [-s * start[j]] for j, s in enumerate(signs)] + [unit[d]]
    values = [abs(x) for x in start] + [Fraction(1)]
    stuck = False
    while True:
        costs = [bounds[i // 2] if i < 2 * d else Fraction(0) for i in basis]
        duals = [dot(costs, [row[k] for row in inverse]) for k in range(d + 1)]
        margin = dot(costs, values)
        if margin == 0:
            break
        likely = 2 * d + int(np.argmax(numbers @ np.array([float(x) for x in duals[:d]])))
        # after a step of length 0 the first variable is taken, which rules out going in circles
        entering = (likely if not stuck and price(likely) < 0
                    else next((i for i in range(2 * d + len(points)) if price(i) < 0), None))
        if entering is None:
            break
        change = [dot(row, column(entering)) for row in inverse]
        step, _, out = min((values[k] / c, basis[k], k) for k, c in enumerate(change) if c > 0)
        pivot = [x / change[out] for x in inverse[out]]
        inverse = [pivot if k == out else [x - c * p for x, p in zip(row, pivot)]
                   for k, (row, c) in enumerate(zip(inverse, change))]
        values = [step if k == out else v - c * step for k, (v, c) in enumerate(zip(values, change))]
        basis[out], stuck = entering, step == 0
    return margin, [-x for x in duals[:d]], [i - 2 * d for i, v in zip(basis, values) if i >= 2 * d and v > 0]


def separate(df: DataFrame, key: str, features: Sequence[str], sign: str, rows_per_pass: int = ROWS_PER_PASS) -> Separation:
    """Separate the rows of ``sign`` 1 from those of −1, or show that no plane can.

    ``key`` names a row; ``features`` are finite numbers without nulls.  A single class, or no row
    at all, is separable.  Every row scores at least half the margin found, so
    rounding does not put a row on the wrong side; classes whose distance is
    too small for double precision are an error.
    """
    x = [F.col(c).cast("double") for c in features]
    rows = df.select(F.col(key).alias("__key"), F.col(sign).cast("int").alias("__sign"), *[c.alias(f"x{j}") for j, c in enumerate(x)])
    names = [f"x{j}" for j in range(len(features))]
    with Persisted(rows) as data:
        sizes = data.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{c}") for c in names],
                         *[F.stddev_pop(c).alias(f"s{c}") for c in names],
                         *[F.covar_pop(c, "__sign").alias(f"c{c}") for c in names]).first()
        if not sizes["n"]:
            return Separation(0, (0.0,) * len(names), 0.0, None)
        centre = [Fraction(sizes[f"m{c}"]) for c in names]
        bounds = [Fraction(1 / sizes[f"s{c}"] if sizes[f"s{c}"] else 1.0) for c in names] + [Fraction(1)]
        # the first plane follows the difference of the class means
        plane = [Fraction(sizes[f"c{c}"]) * b * b for c, b in zip(names, bounds)] + [Fraction(0)]
        margin, pool = Fraction(0), {}
        while True:
            weights = tuple(float(v) for v in plane[:-1])
            offset = float(plane[-1] + dot(plane[:-1], centre))
            score = F.col("__sign") * linear_score(names, weights, offset)
            worst = (data.withColumn("__score", score).where(F.col("__score") <= float(margin / 2))
                     .orderBy("__score", "__key").limit(rows_per_pass).collect())
            if not worst:
                return Separation(sizes["n"], weights, offset, None)
            new = {r["__key"]: [r["__sign"] * v for v in (*[Fraction(r[c]) - m for c, m in zip(names, centre)], Fraction(-1))]
                   for r in worst if r["__key"] not in pool}
            if not new:
                raise ArithmeticError("the classes lie too close together for double precision")
            pool |= new
            margin, plane, support = widest_margin(list(pool.values()), bounds)
            if margin == 0:
                keys = list(pool)
                return Separation(sizes["n"], None, None, tuple(sorted(keys[i] for i in support)))
