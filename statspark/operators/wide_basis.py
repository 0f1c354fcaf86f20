"""The exact basis of many wide vectors, in blocks, with every component kept as a table.

When both the number of rows and their width are large, neither fits a square
factor into one task.  The centred rows are instead turned until they are
orthogonal to one another; their lengths are then the singular values and their
directions the components (the one-sided Jacobi method, on blocks of rows).

Rows are dealt to blocks.  In each round every block meets another one in a
task, which replaces the rows of both by orthogonal rows with the same span and
the same sum of squares.  After a sweep all blocks have met.  Sweeps are
repeated until no two rows had a noticeable angle left; a few suffice, since
the angles shrink quadratically.  Rows without length drop out on the way.

Any number of rows may span few dimensions.  So every task first replaces its
rows by as few as they span, and the rows left are merged over fewer and fewer
tasks.  A span of no more dimensions than two blocks have rows ends in one
task, which makes its rows orthogonal; only a wider span takes the sweeps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statspark.operators.basis import RCOND, Basis, checked_mean, orient
from statspark.operators.joins import storage_index
from statspark.session import materialize, ship_package, work_dir

# Numbers that the rows of two blocks hold together: 256 MB of doubles in one task.
GROUP_VALUES = 1 << 25
# Largest cosine between two rows that counts as orthogonal.
ANGLE = 1e-9
MAX_SWEEPS = 40
# Rows taken at once, and spans that one task merges.
STEP_ROWS = 256
MERGED_SPANS = 4

_ROWS = "block long, vector array<double>, cosine double"


def pairings(n_blocks: int) -> list[list[int]]:
    """Rounds in which every block meets every other once: each round names the lower block of each block's pair."""
    seats = [*range(n_blocks), *([-1] if n_blocks % 2 else [])]
    rounds = []
    for _ in range(max(len(seats) - 1, 1)):
        lower = list(range(n_blocks))
        for one, other in zip(seats[:len(seats) // 2], reversed(seats[len(seats) // 2:])):
            if min(one, other) >= 0:
                lower[one] = lower[other] = min(one, other)
        rounds.append(lower)
        seats = [seats[0], seats[-1], *seats[1:-1]]
    return rounds


def _vectors(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _directions(rows: np.ndarray, short: float = 0.0) -> np.ndarray:
    """Orthonormal rows that span ``rows``, but for directions in which these are no longer than ``short``.

    They come from the products of the rows, which for long rows take far less time than a QR.  Products hold
    lengths to half of the digits only, so directions a million times shorter than the longest are left out too.
    """
    squares, turned = np.linalg.eigh(rows @ rows.T)
    long = squares > max(short ** 2, 1e-12 * squares[-1])
    return (turned[:, long] / np.sqrt(squares[long])).T @ rows


class _Span:
    """Rows ``factor @ basis`` with the same products ``XᵀX`` as all rows added; ``basis`` has orthonormal rows."""

    def __init__(self, width: int):
        self.basis, self.factor, self.longest = np.zeros((0, width)), np.zeros((0, 0)), 0.0

    def add(self, rows: np.ndarray, most: int) -> bool:
        """Add ``rows``, unless they would widen the span beyond ``most`` dimensions."""
        longest = max(self.longest, np.linalg.norm(rows, axis=1).max(initial=0.0))
        short = 1e-3 * RCOND * longest
        basis, parts = self.basis, [rows @ self.basis.T]
        outside = rows - parts[0] @ basis
        while (far := np.linalg.norm(outside, axis=1) > short).any():
            found = _directions(outside[far], short)
            if not len(found):
                break
            if len(basis) + len(found) > most:
                return False
            # short remainders still lean towards the basis; a second pass sets them upright
            found = _directions(found - (found @ basis.T) @ basis)
            parts.append(outside @ found.T)
            outside -= parts[-1] @ found
            basis = np.concatenate([basis, found])
        before = np.pad(self.factor, ((0, 0), (0, len(basis) - len(self.basis))))
        self.basis, self.factor = basis, np.linalg.qr(np.concatenate([before, np.hstack(parts)]), mode="r")
        self.longest = longest
        return True

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Orthogonal rows with those products."""
        _, s, vt = np.linalg.svd(self.factor, full_matrices=False)
        for i in range(0, len(s), STEP_ROWS):
            yield pa.record_batch([_vectors((s[i:i + STEP_ROWS, None] * vt[i:i + STEP_ROWS]) @ self.basis)], ["vector"])


def _spanned(width: int, most: int, mean_of=None):
    """Replace a task's rows, less the mean, by rows with the same products, as few as they span if that is at most ``most``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span, step = _Span(width), min(STEP_ROWS, most)
        for batch in batches:
            for i in range(0, batch.num_rows, step):
                part = batch["vector"].slice(i, step)
                rows = np.asarray(part.flatten(), float).reshape(len(part), width)
                if mean_of is not None:
                    rows = rows - mean_of.value
                if not span.add(rows, most):
                    yield from span.batches()
                    span = _Span(width)
                    span.add(rows, most)
        yield from span.batches()
    return run


def spanning_rows(rows: DataFrame, n: int, mean: np.ndarray, most: int) -> tuple[DataFrame, bool]:
    """``vector`` rows with the same products ``XᵀX`` as the ``n`` rows ``vector`` less ``mean``, and whether they are orthogonal.

    They are, and are as few as the dimensions they span, if those are at most ``most``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    mean_of = spark.sparkContext.broadcast(mean)
    while True:
        tasks = max(1, min(spark.sparkContext.defaultParallelism, -(-n // (MERGED_SPANS * most))))
        rows = materialize(rows.coalesce(tasks).mapInArrow(_spanned(len(mean), most, mean_of), "vector array<double>"))
        before, n, mean_of = n, rows.count(), None
        if n <= most and tasks == 1:
            return rows, True
        if n > most and 2 * n > before:
            return rows, False


def _turn(block_rows: int, least: float, longest: float):
    """Make the rows of a pair of blocks orthogonal, longest first, and drop those shorter than ``least``."""
    def run(table: pa.Table) -> pa.Table:
        blocks = np.asarray(table["block"])
        rows = np.asarray(table["vector"].combine_chunks().flatten()).reshape(len(blocks), -1)
        # the columns of r have the lengths and angles of the rows
        q, r = np.linalg.qr(rows.T)
        lengths = np.linalg.norm(r, axis=0)
        long = lengths > RCOND * longest
        unit = r[:, long] / lengths[long]
        angles = np.abs(unit.T @ unit)
        np.fill_diagonal(angles, 0.0)
        u, s, _ = np.linalg.svd(r, full_matrices=False)
        turned = (u * s)[:, s > least].T @ q.T
        place = np.where(np.arange(len(turned)) < block_rows, blocks.min(), blocks.max())
        return pa.table({"block": place, "vector": _vectors(turned), "cosine": np.full(len(turned), angles.max(initial=0.0))})
    return run


def orthogonal_rows(rows: DataFrame, size: int) -> DataFrame:
    """``vector`` rows, orthogonal to one another, with the same products ``XᵀX`` as the rows ``vector`` of ``rows``.

    Blocks have about ``size`` rows.  Each round is written before the next, so a lost executor repeats one round.
    """
    ship_package(rows.sparkSession)
    longest = rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0] or 0.0
    turn = _turn(size, 1e-3 * RCOND * longest, longest)
    left, n, n_blocks = rows.select("vector"), rows.count(), 0
    for _ in range(MAX_SWEEPS):
        if not n_blocks or -(-n // size) <= n_blocks // 2:
            # at the start, and when half of the blocks will do, deal the rows anew; otherwise long rows
            # gather in the first blocks, and staying there they soon turn no more
            n_blocks = max(1, -(-n // size))
            left = materialize(storage_index(left, "i").select((F.col("i") % n_blocks).alias("block"), "vector"))
        widest = 0.0
        for lower in pairings(n_blocks):
            pair = F.array(*[F.lit(b) for b in lower])[F.col("block").cast("int")]
            turned = materialize(left.withColumn("pair", pair).groupBy("pair").applyInArrow(lambda t: turn(t.drop(["pair"])), _ROWS))
            n, cosine = turned.agg(F.count("block"), F.max("cosine")).first()
            left, widest = turned.select("block", "vector"), max(widest, cosine or 0.0)
        if n_blocks <= 2 or widest <= ANGLE:
            return left.select("vector")
    raise RuntimeError(f"rows are not orthogonal after {MAX_SWEEPS} sweeps")


def basis_tables(df: DataFrame, col: str, path: str, rcond: float = RCOND, block_rows: int | None = None) -> DataFrame:
    """Write the mean and every component of ``col`` as tables under ``path``; return ``(component, sigma, vector)``.

    The tables are those that ``Basis.load`` reads.  Any number of rows and any
    width will do: no task holds more than two blocks of rows, and neither rows
    nor components pass through the driver.  Components come in descending σ,
    σ below ``rcond·σ₁`` are dropped, and each component's entry of largest
    magnitude is positive.
    """
    spark = df.sparkSession
    width, mean, n = checked_mean(df, col)
    spark.createDataFrame([(mean.tolist(), n)], "mean array<double>, n_samples long").write.parquet(os.path.join(path, "mean"))
    size = block_rows or max(1, GROUP_VALUES // (2 * width))

    def unit(batches):
        for batch in batches:
            rows = np.asarray(batch["vector"].flatten()).reshape(batch.num_rows, -1)
            sigma = np.linalg.norm(rows, axis=1)
            yield pa.record_batch([batch["i"], pa.array(sigma), _vectors(orient(rows / sigma[:, None]))],
                                  ["i", "sigma", "vector"])

    rows, orthogonal = spanning_rows(df.select(F.col(col).alias("vector")), n, mean, 2 * size)
    found = materialize(storage_index(rows if orthogonal else orthogonal_rows(rows, size), "i")
                        .mapInArrow(unit, "i long, sigma double, vector array<double>"))
    # a spectrum has at most one number for each element of a vector
    order = Window.orderBy(F.desc("sigma"), "i")
    ranked = (found.select("i", "sigma").withColumn("component", F.row_number().over(order))
              .withColumn("most", F.max("sigma").over(Window.partitionBy())).where(F.col("sigma") >= rcond * F.col("most")))
    components = os.path.join(path, "components")
    found.join(F.broadcast(ranked.select("i", "component")), "i").select("component", "sigma", "vector").write.parquet(components)
    return spark.read.parquet(components)


def basis_fit_blocks(df: DataFrame, col: str, k: int | None = None, rcond: float = RCOND) -> Basis:
    """``basis_tables``, with the leading ``k`` components (all without ``k``) loaded for use on the driver."""
    path = work_dir(df.sparkSession, "wide_basis")
    basis_tables(df, col, path, rcond)
    return Basis.load(df.sparkSession, path, k)
