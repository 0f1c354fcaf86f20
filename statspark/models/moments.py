"""Per-partition partial sums for the second-order solvers.

A Newton step needs, per iteration, a few scalar sums, a gradient of length
``p`` and a ``p × p`` curvature matrix over all rows.  Every task reduces
its rows to those numbers with NumPy over Arrow batches and emits one small
row.  These rows are added up in a tree of grouped tasks until at most
``FAN_IN`` are left for the driver, so neither a task nor the driver sees more
of them when the data has more partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statspark.session import ship_package

# A function of the batch's columns (name to NumPy array) returning a flat
# vector of sums of fixed length.
BatchSums = Callable[[dict[str, np.ndarray]], np.ndarray]


# Partial sums that one task, or the driver, adds up.
FAN_IN = 64


def partition_sums(data: DataFrame, columns: Sequence[str], fn: BatchSums, size: int) -> np.ndarray:
    """``Σ fn(batch)`` over every Arrow batch of ``data`` (columns must be non-null doubles)."""
    cols = list(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(size)
        for b in batches:
            if b.num_rows:
                acc += fn({c: b.column(c).to_numpy(zero_copy_only=False) for c in cols})
        yield _one_row(TaskContext.get().partitionId(), acc)

    def add(rows: pa.Table) -> pa.Table:
        total = np.asarray(rows["s"].combine_chunks().flatten()).reshape(-1, size).sum(axis=0)
        return pa.Table.from_batches([_one_row(rows["part"][0].as_py(), total)])

    ship_package(data.sparkSession)
    schema = "part long, s array<double>"
    sums, left = data.select(*cols).mapInArrow(run, schema), data.rdd.getNumPartitions()
    while left > FAN_IN:
        sums = sums.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("part").applyInArrow(add, schema)
        left = -(-left // FAN_IN)
    return np.sum([r["s"] for r in sums.collect()], axis=0)


def _one_row(part: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([part], pa.int64()), pa.array([values], pa.list_(pa.float64()))], ["part", "s"])


def solve_scaled(h: np.ndarray, g: np.ndarray, ridge: float = 1e-12, floor: float = 0.0) -> np.ndarray:
    """Solve ``h·x = g`` after scaling ``h`` to unit diagonal.

    Features on very different scales (lux beside kg/kg) make ``h`` badly
    conditioned; symmetric diagonal scaling restores most of the lost digits.
    A tiny ridge keeps directions without curvature solvable, and ``floor``
    raises diagonal entries below ``floor·max(diag)`` to that level.
    """
    h = h.copy()
    diag = np.diag(h).copy()
    if floor > 0 and diag.max() > 0:
        low = diag < floor * diag.max()
        h[low, low] = floor * diag.max()
    d = np.sqrt(np.where(np.diag(h) > 0, np.diag(h), 1.0))
    hs = h / np.outer(d, d) + ridge * np.eye(len(g))
    try:
        return np.linalg.solve(hs, g / d) / d
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(hs, g / d, rcond=None)[0] / d


class Persisted:
    """Keep a DataFrame in memory (spilling to disk) for the duration of a fit."""

    def __init__(self, df: DataFrame):
        self.df = df
        self._mine = not df.storageLevel.useMemory

    def __enter__(self) -> DataFrame:
        if self._mine:
            self.df.persist(StorageLevel.MEMORY_AND_DISK)
        return self.df

    def __exit__(self, *exc) -> None:
        if self._mine:
            self.df.unpersist()
