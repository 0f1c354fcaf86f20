"""Short codes for vectors: each part of a vector is replaced by the nearest entry of the part's codebook.

The nearest entry is found by slicing and intersecting.  For every dimension
of a part the entries' coordinates are sorted, and a prefix mask holds one bit
for each entry up to a coordinate.  A radius around the vector's part selects a
range in each dimension; the ANDed masks of the ranges leave the entries
within the radius in every dimension.  The radius is the distance to one known
entry, so the nearest entry is always among those left, and only they are
measured.

Vectors are compared as whole numbers, ``floor(4096 * x)``, so codes and
codebooks do not depend on how Spark deals the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statspark.session import ship_package

SCALE = 4096
# Beyond this a squared distance may not fit in 64 bits.
LARGEST = 2.0 ** 16


class Slices:
    """The entries of one part's codebook (at most 64), ready for searches."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        bits = np.uint64(1) << np.arange(len(entries), dtype=np.uint64)
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        self.prefixes = [np.append(np.uint64(0), np.bitwise_or.accumulate(bits[own])) for own in order.T]
        # the dimension in which the entries lie furthest apart gives the first guess
        self.widest = int(np.argmax(self.sorted[-1] - self.sorted[0]))
        self.guesses = order[:, self.widest]

    def nearest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row and its squared distance; the lower index wins ties."""
        line = self.sorted[:, self.widest]
        guess = self.guesses[np.searchsorted((line[1:] + line[:-1]) / 2, values[:, self.widest])]
        best = ((values - self.entries[guess]) ** 2).sum(axis=1)
        radius = np.ceil(np.sqrt(best.astype(float))).astype(np.int64) + 1
        left = np.full(len(values), np.iinfo(np.uint64).max, np.uint64)
        for i, prefix in enumerate(self.prefixes):
            low = np.searchsorted(self.sorted[:, i], values[:, i] - radius, side="left")
            high = np.searchsorted(self.sorted[:, i], values[:, i] + radius, side="right")
            left &= prefix[high] & ~prefix[low]
        found = np.full(len(values), len(self.entries), np.int64)
        for i, entry in enumerate(self.entries):
            rows = np.flatnonzero(left >> np.uint64(i) & np.uint64(1))
            distance = ((values[rows] - entry) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (i < found[rows]))
            found[rows[closer]], best[rows[closer]] = i, distance[closer]
        return found, best


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """One row of ``floor(4096 * x)`` for each vector; all must have one length."""
    flat = np.asarray(vectors.flatten()).astype(float)
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST:.0f} of 0")
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(vectors), -1)


def usable(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    own = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(~F.exists(own, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def fit(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16,
        rounds: int = 6) -> np.ndarray:
    """Codebooks as an array of parts by entries by positions.

    They start as the parts of the vectors with the smallest keys.  In each
    round every part of every vector goes to its nearest entry, and each entry
    becomes the floor of the mean of its parts; an entry without parts stays.
    Tasks add up their own rows, so one row per entry leaves each task.
    Vectors that are not ``usable`` are left out.  With fewer vectors than
    ``entries`` the codebooks are as short; without any they are empty.
    """
    if not 1 <= entries <= 64:
        raise ValueError("a codebook holds 1 to 64 entries")
    ship_package(vectors.sparkSession)
    rows = vectors.where(usable(vector)).select(key, F.col(vector).alias("vector"))
    lengths = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if lengths[0] is None:
        return np.zeros((parts, 0, 0), np.int64)
    if lengths[0] != lengths[1] or lengths[0] % parts or not lengths[0]:
        raise ValueError(f"vectors need one length that {parts} divides, not {lengths[0]} to {lengths[1]}")
    first = rows.orderBy(key, "vector").limit(entries).select(F.col("vector").cast("array<double>")).collect()
    books = whole_numbers(pa.array([r[0] for r in first], pa.list_(pa.float64()))).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(_sums(books), "part int, entry int, n long, total array<long>")
        total = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(books.shape[2])]
        books = books.copy()
        # one row for each entry of each codebook
        for part, entry, n, *values in sums.groupBy("part", "entry").agg(F.sum("n"), *total).collect():
            books[part, entry] = np.array(values) // n
    return books


def _sums(books: np.ndarray):
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in books]
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            values = whole_numbers(batch["vector"]).reshape(batch.num_rows, parts, width)
            for part in range(parts):
                found, _ = slices[part].nearest(values[:, part])
                counts[part] += np.bincount(found, minlength=entries)
                np.add.at(totals[part], found, values[:, part])
        part, entry = np.nonzero(counts)
        yield pa.record_batch([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
                               pa.array(list(totals[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])
    return run


def encode(vectors: DataFrame, books: np.ndarray, vector: str = "embedding", out: str = "code") -> DataFrame:
    """The ``usable`` rows of ``vectors`` with ``out``: the ``entries`` (one per part) and the squared ``error``.

    Other columns stay as they are; a column named ``out`` is replaced.
    """
    ship_package(vectors.sparkSession)
    parts, _, width = books.shape

    @F.arrow_udf("struct<entries: array<int>, error: long>")
    def code(values: pa.Array) -> pa.Array:
        own = whole_numbers(values).reshape(len(values), parts, width)
        found = [Slices(book).nearest(own[:, part]) for part, book in enumerate(books)]
        entries = np.stack([f[0] for f in found], axis=1).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * parts, pa.int32()), pa.array(entries.ravel()))
        return pa.StructArray.from_arrays([lists, pa.array(sum(f[1] for f in found))], ["entries", "error"])

    kept = vectors.where(usable(vector))
    if not books.size:
        return kept.withColumn(out, F.lit(None).cast("struct<entries: array<int>, error: long>"))
    return kept.withColumn(out, code(F.col(vector)))


def decode(entries: str | Column, books: np.ndarray) -> Column:
    """The vector that a code stands for: the entries' components, scaled back."""
    table = F.array(*[F.array(*[F.array(*[F.lit(float(x) / SCALE) for x in entry]) for entry in book]) for book in books])
    own = F.col(entries) if isinstance(entries, str) else entries
    return F.flatten(F.transform(own, lambda entry, part: table[part][entry]))
