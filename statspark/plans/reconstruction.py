"""Held-out reconstruction: learn a low-rank basis on some groups, test it on others.

``holdout_reconstruction`` holds out whole groups (the last ones by id),
fits the basis on the remaining samples, chooses its rank from the
spectrum, and then takes the first sample of every held-out group as a
probe: its relative reconstruction error at that rank and its components
ranked by signed weight.

Only the basis reaches the driver (bounded by the vector width); the
probes are found with one aggregate per held-out group and a semi join
against that small table, and projecting them is one Arrow pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statspark.operators.basis import (
    Basis,
    basis_fit,
    basis_project,
    rank_for,
    reconstruction_error,
    top_components,
)
from statspark.operators.split import split_by_group
from statspark.session import materialize


@dataclass
class HoldoutReconstruction:
    """The fitted basis, the chosen rank and the per-probe results.

    ``errors``: key, group, ``rank`` and ``rel_error`` per probe.
    ``top``: key, group, ``rank`` (1-based position), ``component`` and
    ``weight`` for each probe's largest signed weights.
    """
    basis: Basis
    rank: int
    errors: DataFrame
    top: DataFrame


def first_per_group(df: DataFrame, key: str, group: str, order: str) -> DataFrame:
    """Rows of ``df`` that come first in their group: lowest ``order``, ties to the lowest ``key``.

    One aggregate yields a (group, key) row per group; the rows themselves
    are fetched by a semi join, so wide columns never enter the aggregate.
    """
    first = df.groupBy(group).agg(F.min(F.struct(order, key)).alias("__p"))
    return df.join(first.select(F.col(f"__p.{key}").alias(key)), key, "left_semi")


def holdout_reconstruction(df: DataFrame, key: str, group: str, col: str, holdout_last: int = 2,
                           order: str | None = None, threshold: float = 0.95, power: int = 1,
                           top_k: int = 10, persist_to: str | None = None) -> HoldoutReconstruction:
    """Fit on all groups but the last ``holdout_last`` and reconstruct each held-out group's first sample.

    ``order`` picks the first sample of a group (default: ``key``).  The rank
    is the first whose running share of ``Σσ^power`` reaches ``threshold``.
    When ``persist_to`` is given, the mean and basis are written there and
    read back, so later jobs can reuse them without refitting.
    """
    sides = materialize(split_by_group(df.select(key, group, *([order] if order and order != key else []), col),
                                       group, holdout_last))
    basis = basis_fit(sides.where(F.col("split") == "train"), col)
    if persist_to:
        basis.save(df.sparkSession, persist_to)
        basis = Basis.load(df.sparkSession, persist_to)
    r = rank_for(basis, threshold, power)
    probes = first_per_group(sides.where(F.col("split") == "holdout"), key, group, order or key)
    errors = reconstruction_error(probes, basis, r, col, [key, group]).select(
        key, group, F.lit(r).alias("rank"), "rel_error")
    weights = basis_project(probes, basis, r, col, [key, group])
    return HoldoutReconstruction(basis, r, errors, top_components(weights, top_k, key_cols=[key, group]))
