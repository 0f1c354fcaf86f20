"""Pack documents into training sequences of fixed capacity.

Best-fit decreasing: the longest document goes first, each into the fullest
bin that still has room for it.  Open bins are ordered by what is left in
them, and every bin carries bitmaps of the sources it holds once, of those it
holds twice, and of its duplicate clusters.  A document may not be the third
of its source in a bin nor the second of its cluster, so the search moves on
to the next larger residual until it meets a compatible bin, or opens a new
one.  (With one document per source, a source with a third of all documents
would leave a quarter of the room empty.)

Each task packs the rows that it reads, a bounded group at a time; nothing is
shuffled and no group of equal documents meets in one place.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statspark.session import ship_package

CAPACITY = 8192
GROUP_ROWS = 10_000
BITS = 256
PLACE = "struct<bin:bigint,offset:int,start:bigint,length:int>"
PLACE_ARROW = pa.struct([("bin", pa.int64()), ("offset", pa.int32()), ("start", pa.int64()), ("length", pa.int32())])


def bit(key: int | None) -> int:
    """The bitmap with the bit of a hashed key; an unknown key conflicts with nothing.

    Two keys may share a bit; a document then passes over a bin it could have joined.
    """
    return 0 if key is None else 1 << key % BITS


class Bin(NamedTuple):
    """A bin's number and the bitmaps of what it holds."""
    number: int
    once: int = 0
    twice: int = 0
    clusters: int = 0

    def accepts(self, source: int, cluster: int) -> bool:
        return not (self.twice & source or self.clusters & cluster)

    def holding(self, source: int, cluster: int) -> Bin:
        return Bin(self.number, self.once | source, self.twice | self.once & source, self.clusters | cluster)


class Bins:
    """Open bins ordered by residual capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self.residuals: list[int] = []
        self.open: dict[int, list[Bin]] = {}

    def _take(self, length: int, source: int, cluster: int) -> tuple[Bin, int]:
        """Remove the tightest compatible bin, or open one; the bin and its residual."""
        for at in range(bisect_left(self.residuals, length), len(self.residuals)):
            residual = self.residuals[at]
            bins = self.open[residual]
            for i, found in enumerate(bins):
                if found.accepts(source, cluster):
                    del bins[i]
                    if not bins:
                        del self.open[residual], self.residuals[at]
                    return found, residual
        self.opened += 1
        return Bin(self.opened - 1), self.capacity

    def add(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Place a document in the tightest compatible bin; the bin's number and the offset in it."""
        found, residual = self._take(length, source, cluster)
        left = residual - length
        if left:
            if left not in self.open:
                insort(self.residuals, left)
                self.open[left] = []
            self.open[left].append(found.holding(source, cluster))
        return found.number, self.capacity - residual


def pack_group(rows: Iterable[tuple], capacity: int) -> Iterator[tuple]:
    """Pack ``(row, length, source hash, cluster hash)``; yields ``(row, start, length, bin, offset)``.

    A document longer than a bin is cut: whole pieces fill bins of their own
    and the rest is packed like any other document.
    """
    pieces = []
    for row, length, source, cluster in rows:
        pieces += [(min(capacity, length - start), start, row, bit(source), bit(cluster))
                   for start in range(0, length, capacity)]
    bins = Bins(capacity)
    for length, start, row, source, cluster in sorted(pieces, key=lambda p: -p[0]):
        yield (row, start, length, *bins.add(length, source, cluster))


def pack(docs: DataFrame, length: Column, source: Column, cluster: Column, capacity: int = CAPACITY,
         group_rows: int = GROUP_ROWS, out: str = "place") -> DataFrame:
    """``docs`` with a struct ``out`` for each piece: ``bin``, ``offset`` in the bin, ``start`` and ``length``.

    Documents of at most ``capacity`` are one piece; longer ones come back as
    several rows.  Rows of null or zero length take no room and have no
    piece: their ``out`` is null.  A column named ``out`` is replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop(out)
    names = kept.columns
    keyed = docs.select(*[F.col(f"`{c}`") for c in names], length.cast("long").alias("__length"),
                        F.when(source.isNotNull(), F.xxhash64(source)).alias("__source"),
                        F.when(cluster.isNotNull(), F.xxhash64(cluster)).alias("__cluster"))
    schema = T.StructType([*kept.schema.fields, T.StructField(out, T._parse_datatype_string(PLACE))])

    def packed(table: pa.Table, first_bin: int) -> tuple[pa.Table, int]:
        keys = [table[c].to_pylist() for c in ("__length", "__source", "__cluster")]
        rows = list(pack_group(((i, n or 0, s, c) for i, (n, s, c) in enumerate(zip(*keys))), capacity))
        places = [{"bin": first_bin + b, "offset": at, "start": start, "length": n} for _, start, n, b, at in rows]
        placed = {r[0] for r in rows}
        empty = [i for i in range(table.num_rows) if i not in placed]
        result = table.select(names).take([r[0] for r in rows] + empty)
        column = pa.array(places + [None] * len(empty), PLACE_ARROW)
        return result.append_column(out, column), 1 + max((p["bin"] for p in places), default=first_bin - 1)

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin, waiting = TaskContext.get().partitionId() << 33, []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= group_rows:
                table, next_bin = packed(pa.Table.from_batches(waiting), next_bin)
                yield from table.to_batches()
                waiting = []
        if waiting:
            yield from packed(pa.Table.from_batches(waiting), next_bin)[0].to_batches()

    return keyed.mapInArrow(pack_all, schema)
