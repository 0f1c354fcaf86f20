"""Per-unit rates and per-group picks (first, random, minimum).

Picks are ``min_by`` aggregates: each task keeps one candidate per group
before the shuffle, so a group holding a large share of the rows costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_rates(trials: DataFrame, run: str = "run_id", unit: str = "unit_id",
               outcome: str = "outcome") -> DataFrame:
    """Trials, successes and success rate per (run, unit); null outcomes are skipped."""
    t = trials.where(F.col(outcome).isNotNull())
    return (t.groupBy(run, unit)
            .agg(F.count(F.lit(1)).alias("n_trials"), F.sum(F.col(outcome).cast("long")).alias("n_success"))
            .withColumn("rate", F.col("n_success") / F.col("n_trials")))


def random_order(seed: int, *cols: str) -> Column:
    """Seeded pseudo-random order key: a 64-bit hash of the seed and ``cols``."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _picked(cols: Sequence[str], order: Column) -> Column:
    return F.min_by(F.struct(*[F.col(c) for c in cols]), order)


def pick_first(df: DataFrame, group: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Row with the lowest ``order`` in each group."""
    return df.groupBy(group).agg(_picked(cols, F.col(order)).alias("p")).select(group, "p.*")


def pick_min(df: DataFrame, group: str, value: str, key: str, cols: Sequence[str]) -> DataFrame:
    """Row with the lowest ``value`` in each group, ties to the lowest ``key``."""
    return (df.groupBy(group).agg(_picked(cols, F.struct(F.col(value), F.col(key))).alias("p"))
            .select(group, "p.*"))


def pick_random(df: DataFrame, group: str, key: str, cols: Sequence[str], seed: int = 1234) -> DataFrame:
    """One row per group, each equally likely, repeatable for a seed.

    Every row gets an independent hash of (seed, group, key); the row with the
    smallest hash is uniformly distributed over the group.
    """
    order = F.struct(random_order(seed, group, key), F.col(key))
    return df.groupBy(group).agg(_picked(cols, order).alias("p")).select(group, "p.*")


def pick_all(units: DataFrame, group: str = "run_id", key: str = "unit_id", value: str = "rate",
             cols: Sequence[str] = ("unit_id", "n_trials", "rate"), seed: int = 1234,
             extra: Sequence[Column] = ()) -> DataFrame:
    """First, random and minimum pick per group in one aggregate.

    Output columns: ``group`` then ``first``, ``random`` and ``min`` structs of
    ``cols``, then any ``extra`` aggregates computed in the same pass.
    """
    return units.groupBy(group).agg(
        _picked(cols, F.col(key)).alias("first"),
        _picked(cols, F.struct(random_order(seed, group, key), F.col(key))).alias("random"),
        _picked(cols, F.struct(F.col(value), F.col(key))).alias("min"),
        *extra,
    )
