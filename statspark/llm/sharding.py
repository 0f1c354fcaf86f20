"""Assign rows to shards on a consistent-hash ring with bounded loads.

Every shard owns many points of a ring.  A key hashes to a position and
belongs to the next point clockwise.  A shard that is full passes the keys
beyond its capacity on, clockwise, to the next shard with room.  Balance is
thus guaranteed, while a changed number of shards moves only the keys near the
new points and the overflow.

The rows are sorted along the ring once and numbered.  Each arc between two
points is then a run of row numbers, so the plan is a short list of runs per
shard made from one count per arc: no shard, arc or key, however large, is
gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statspark.operators.joins import storage_index
from statspark.session import ship_package

POINTS_PER_SHARD = 128


def ring(shards: int, points: int = POINTS_PER_SHARD) -> tuple[np.ndarray, list[int]]:
    """Positions of all points in ring order and the shard that owns each."""
    own = sorted((int.from_bytes(hashlib.blake2b(f"{s}:{i}".encode(), digest_size=8).digest(), "big", signed=True), s)
                 for s in range(shards) for i in range(points))
    return np.array([p for p, _ in own], np.int64), [s for _, s in own]


def capacities(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """Rows each shard may hold: the even share, one more for the first ``rows % shards``, plus ``slack``."""
    extra = int(slack * rows / shards)
    return [rows // shards + (s < rows % shards) + extra for s in range(shards)]


def plan_runs(counts: Sequence[int], owners: Sequence[int], room: Sequence[int]) -> list[tuple[int, int, int]]:
    """Runs ``(first row, rows, shard)`` in row order for arcs of ``counts`` rows owned by ``owners``.

    Each shard first takes what lies on its own arcs, in ring order, up to its
    ``room``.  What is left of an arc moves clockwise to shards with room.
    """
    room, runs, over = list(room), [], []
    for arc, (first, n) in enumerate(zip(accumulate(counts, initial=0), counts)):
        own = min(n, room[owners[arc]])
        room[owners[arc]] -= own
        runs.append((first, own, owners[arc]))
        over.append((arc, first + own, n - own))
    for arc, first, n in over:
        while n:
            arc = (arc + 1) % len(owners)
            took = min(n, room[owners[arc]])
            room[owners[arc]] -= took
            runs.append((first, took, owners[arc]))
            first, n = first + took, n - took
    return sorted(r for r in runs if r[1])


def assign_shards(df: DataFrame, key: str, shards: int, slack: float = 0.0, out: str = "place") -> DataFrame:
    """``df`` with a struct ``out``: ``shard`` and ``slot``, the row's gapless position in its shard.

    With no ``slack`` the shards' row counts differ by at most one.  Null keys
    share one position; rows of one key may be spread when their shard is full.
    A column named ``out`` is replaced.  The frame is written once, so pass
    only the columns that are needed.
    """
    ship_package(df.sparkSession)
    positions, owners = ring(shards)
    # rows past the last point belong to the first one
    owners = [*owners, owners[0]]
    arc_of = F.pandas_udf(lambda p: pd.Series(np.searchsorted(positions, p)), "int")
    # the row's own number lets one key's rows be sorted into several partitions
    placed = df.withColumns({"__position": F.xxhash64(F.col(key)), "__row": F.monotonically_increasing_id()})
    ranked = storage_index(placed.orderBy("__position", "__row"), "__rank")
    counts = [0] * len(owners)
    for arc, n in ranked.groupBy(arc_of("__position").alias("arc")).count().collect():
        counts[arc] = n
    runs = plan_runs(counts, owners, capacities(sum(counts), shards, slack))
    used, slots = [0] * shards, []
    for _, n, shard in runs:
        slots.append(used[shard])
        used[shard] += n
    first, shard, slot = (np.array(x, np.int64) for x in ([r[0] for r in runs], [r[2] for r in runs], slots))

    def place(ranks: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(first, ranks, side="right") - 1
        return pd.DataFrame({"shard": shard[run].astype(np.int32), "slot": slot[run] + ranks - first[run]})

    return (ranked.withColumn(out, F.pandas_udf(place, "shard int, slot long")("__rank"))
            .drop("__position", "__row", "__rank"))
