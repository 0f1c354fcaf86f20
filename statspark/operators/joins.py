"""Joins and positional helpers.

The source jobs align rows by position; here rows carry keys, so alignment
becomes an equi-join.  Positions (1..n in a stated order) are computed
without a single-partition window: rows are range-partitioned by the order,
each partition is counted, and the partition offsets (one number per
partition) are added to the row number inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statspark.session import materialize

BROADCAST_ROWS = 1_000_000
# Largest side broadcast when its rows carry vectors.
BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The row count is checked (one cheap aggregate); a larger side is returned
    unhinted so the planner shuffles it instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def pair_predictions(pred: DataFrame, truth: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Each prediction beside its true label, matched on ``key``; without a label the truth's columns are null.

    Either side may repeat rows: copies share a key and count once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return pred.dropDuplicates(keys).join(truth.dropDuplicates(keys), keys, "left")


def lookup_components(top: DataFrame, basis: DataFrame, component: str = "component",
                      weight: str = "weight", digits: int = 1) -> DataFrame:
    """Each ranked component's vector beside it, with the weight rounded (ties to even).

    Only the components some row refers to are kept; they are broadcast when
    their vectors fit in ``BROADCAST_BYTES`` and shuffled otherwise.
    """
    from statspark.functions.scalar import round_half_even
    used = basis.join(top.select(component).distinct(), component, "left_semi")
    joined = top.join(broadcast_if_small(used, _rows_within(used, BROADCAST_BYTES)), component)
    return joined.withColumn(weight, round_half_even(weight, digits))


def _rows_within(df: DataFrame, max_bytes: int) -> int:
    """How many rows of ``df`` fit in ``max_bytes``, from its widest array (8 bytes per element)."""
    arrays = [f.name for f in df.schema.fields if f.dataType.simpleString().startswith("array")]
    if not arrays:
        return BROADCAST_ROWS
    widest = df.agg(F.greatest(*[F.max(F.size(c)) for c in arrays], F.lit(1)).alias("w")).first()["w"] or 1
    return max(1, min(BROADCAST_ROWS, max_bytes // (8 * (int(widest) + len(df.columns)))))


def running_sum(df: DataFrame, order: Sequence[str], value: Column | str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` must be unique.  Rows are range-partitioned by ``order`` and
    tagged with their partition, and that tagged frame is written once, so
    the per-partition totals and the rows they are added back to see the
    same partition numbers (two reads of one shuffle may be split
    differently at run time).  Each partition's total is one row; the
    offsets before each partition come from a window over those few rows,
    and a tiny broadcast join adds them to the running sum inside the
    partition.  No step gathers the rows into one task.
    """
    pid = "__pid"
    tagged = materialize(df.withColumn("__v", F.col(value) if isinstance(value, str) else value)
                         .repartitionByRange(*order).withColumn(pid, F.spark_partition_id()))
    totals = tagged.groupBy(pid).agg(F.sum("__v").alias("__tot"))
    offsets = totals.select(
        pid, (F.sum("__tot").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    local = Window.partitionBy(pid).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # one row per partition: a bounded side
    return (tagged.join(F.broadcast(offsets), pid)
            .withColumn(out, F.coalesce(F.col("__off"), F.lit(0)) + F.sum("__v").over(local))
            .drop(pid, "__off", "__v"))


def storage_index(df: DataFrame, out: str = "i") -> DataFrame:
    """Add contiguous 0-based row numbers in storage order, without sorting.

    The frame is written once with ``monotonically_increasing_id`` (partition
    number in the high bits, position in the partition below), so the ids are
    fixed; per-partition counts, one row per partition, give each
    partition's offset.
    """
    mid = "__mid"
    tagged = materialize(df.withColumn(mid, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(mid), 33)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    # one row per partition: a bounded side
    return (tagged.join(F.broadcast(offsets), part == F.col("__part"))
            .withColumn(out, F.col("__off") + F.col(mid) - F.shiftleft(F.col("__part"), 33))
            .drop(mid, "__part", "__off"))


def global_row_number(df: DataFrame, order: Sequence[str], out: str = "position") -> DataFrame:
    """Add 1-based positions in the total order ``order`` (which must be unique)."""
    return running_sum(df, order, F.lit(1).cast("long"), out).withColumn(out, F.col(out).cast("long"))


def assign_groups(df: DataFrame, position: str, sizes: DataFrame, group: str = "group_no",
                  size: str = "size", bucket_rows: int = 4096) -> DataFrame:
    """Map 1-based positions to groups from run lengths.

    ``sizes`` lists each group's row count in group order.  Group ``g`` covers
    the positions after the counts of the groups before it, through its own
    count.  The range join is an equi-join on position buckets: each group's
    span is exploded into the buckets it touches and positions are matched
    within their bucket, so no pair of rows is compared blindly.
    """
    spans = (running_sum(sizes.where(F.col(size) > 0), [group], F.col(size).cast("long"), "__end")
             .withColumn("__start", F.col("__end") - F.col(size) + 1))
    b = F.lit(bucket_rows)
    spans = spans.withColumn("__bucket", F.explode(F.sequence(
        F.floor(F.col("__start") / b), F.floor(F.col("__end") / b))))
    keyed = df.withColumn("__bucket", F.floor(F.col(position) / b))
    joined = keyed.join(spans.select(group, "__start", "__end", "__bucket"), "__bucket")
    return (joined.where((F.col(position) >= F.col("__start")) & (F.col(position) <= F.col("__end")))
            .drop("__bucket", "__start", "__end"))
