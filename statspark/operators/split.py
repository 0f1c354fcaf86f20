"""Exact, repeatable splits by key.

A split gives each part ``rint(fraction·n)`` rows (ties to even) and the last
part the rest.  Rows are ranked by a 52-bit hash of ``"<seed>:<key>"``
(shuffled splits) or by the key itself (ordered splits), ties broken by key.
The rank is never materialised with a single-partition sort.  Instead, each
cut point (the row at a given rank) is found by refining range counts: count
rows per bucket of the ordering value, keep the bucket holding the cut, and
repeat on it until it holds few rows, which are then ordered exactly.  Each
level is one aggregate whose result has at most ``BUCKETS`` rows, so the
work is a handful of passes over the data and the driver only ever sees
bucket counts.  Assigning the split is then a map-only projection; it does
not depend on partitioning or on the order rows are stored.

The hash is ``conv(substr(md5(s), 1, 13), 16, 10)``: the first 13 hex digits
of the MD5 of the text, read as an integer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
FINAL_ROWS = 20_000


def split_hash(key: Column | str, seed: int) -> Column:
    """52-bit hash of ``"<seed>:<key>"`` used to shuffle rows repeatably."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


@dataclass(frozen=True)
class Cut:
    """The last row (ordering value, key) of a lower part, or empty."""
    order: int | None
    key: int | None

    def below_or_at(self, order: Column, key: Column) -> Column:
        if self.order is None:
            return F.lit(False)
        o, k = F.lit(self.order).cast("long"), F.lit(self.key).cast("long")
        return (order < o) | ((order == o) & (key <= k))


def part_sizes(n: int, fractions: Sequence[float]) -> list[int]:
    """Row counts per part: ``rint(f·n)`` for all but the last, which gets the rest."""
    sizes = [int(round(f * n)) for f in fractions[:-1]]
    if sum(sizes) > n:
        raise ValueError(f"fractions {list(fractions)} exceed the {n} rows")
    return sizes + [n - sum(sizes)]


def _find_cut(df: DataFrame, o: str, k: str, rank: int, lo: int, hi: int) -> Cut:
    """The row at 1-based ``rank`` in the order (o, k), by range refinement."""
    remaining = rank
    while True:
        span = hi - lo + 1
        width = max(1, -(-span // BUCKETS))
        scope = df.where((F.col(o) >= F.lit(lo)) & (F.col(o) <= F.lit(hi)))
        bucket = F.expr(f"(`{o}` - CAST({lo} AS BIGINT)) div CAST({width} AS BIGINT)")
        counts = sorted((r[0], r[1]) for r in scope.groupBy(bucket.alias("b")).count().collect())
        seen = 0
        for b, cnt in counts:
            if seen + cnt >= remaining:
                break
            seen += cnt
        else:
            raise ValueError("rank beyond the number of rows")
        remaining -= seen
        lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
        if cnt <= FINAL_ROWS or width == 1:
            rows = (df.where((F.col(o) >= F.lit(lo)) & (F.col(o) <= F.lit(hi)))
                    .select(o, k).orderBy(o, k).offset(remaining - 1).limit(1).collect())
            return Cut(int(rows[0][0]), int(rows[0][1]))


def cut_points(df: DataFrame, order_col: str, key_col: str, ranks: Sequence[int]) -> list[Cut]:
    """Cut rows (order, key) at each 1-based rank; rank 0 gives an empty cut."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).collect()[0]
    out = []
    for r in ranks:
        out.append(Cut(None, None) if r <= 0 else _find_cut(df, order_col, key_col, r, int(bounds[0]), int(bounds[1])))
    return out


def keyed_split(df: DataFrame, key: str, fractions: Sequence[float] = (0.8, 0.2),
                names: Sequence[str] = ("train", "test"), seed: int = 123,
                shuffle: bool = True, out: str = "split") -> DataFrame:
    """Add ``out`` naming each row's part.

    ``key`` must be unique and integral.  With ``shuffle`` rows are ranked by
    the seeded hash, otherwise by the key (earliest keys in the first part).
    Part sizes are exact and the membership is the same under any
    partitioning.  The input's plan runs once for the cut search (only the
    ordering value and key are kept, in memory or on local disk, while it
    runs) and once more when the result is used.
    """
    if len(fractions) != len(names):
        raise ValueError("one name per fraction")
    order = "__split_order"
    keyed = df.withColumn(order, split_hash(key, seed) if shuffle else F.col(key).cast("long"))
    # the count and the cut search read only (order, key): that narrow
    # projection is computed once and kept while they run, instead of
    # re-running the input's plan for every pass
    narrow = keyed.select(order, F.col(key).cast("long").alias(key)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = narrow.count()
        sizes = part_sizes(n, fractions)
        ranks, acc = [], 0
        for s in sizes[:-1]:
            acc += s
            ranks.append(acc)
        cuts = cut_points(narrow, order, key, ranks) if n else [Cut(None, None)] * len(ranks)
    finally:
        narrow.unpersist()
    o, k = F.col(order), F.col(key).cast("long")
    expr = None
    for cut, name in zip(cuts, names[:-1]):
        cond = cut.below_or_at(o, k)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return keyed.withColumn(out, expr).drop(order)


def split_train_test(df: DataFrame, key: str, train: float = 0.8, seed: int = 123) -> DataFrame:
    """Seeded, shuffled, unstratified train/test split (``rint(train·n)`` train rows)."""
    return keyed_split(df, key, (train, 1.0 - train), ("train", "test"), seed=seed)


def split_train_val_test(df: DataFrame, key: str, train: float = 0.7, val: float = 0.2,
                         seed: int = 123, shuffle: bool = True) -> DataFrame:
    """Train/validation/test split; unshuffled keeps key order."""
    return keyed_split(df, key, (train, val, 1.0 - train - val), ("train", "val", "test"),
                       seed=seed, shuffle=shuffle)


def split_by_group(df: DataFrame, group: str, holdout_last: int = 2,
                   names: Sequence[str] = ("train", "holdout"), out: str = "split") -> DataFrame:
    """Hold out whole groups: the last ``holdout_last`` distinct groups by id.

    The distinct group ids are aggregated (a small set: one row per group),
    ranked descending and joined back, so no group lands on both sides.
    """
    groups = df.select(group).distinct()
    last = groups.orderBy(F.col(group).desc()).limit(holdout_last).withColumn("__held", F.lit(True))
    return (df.join(F.broadcast(last), group, "left")
            .withColumn(out, F.when(F.col("__held"), F.lit(names[1])).otherwise(F.lit(names[0])))
            .drop("__held"))
