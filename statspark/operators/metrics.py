"""Classification and extent metrics, each a single aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statspark.functions.scalar import round_half_even


def class_balance(df: DataFrame, label: str, classes: Sequence[int] | None = None,
                  digits: int = 3) -> DataFrame:
    """Count and share of each class; ``classes`` lists classes to report even when absent.

    The grouped result has one row per class, so the total is a window over
    that tiny result rather than a second pass over the data.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    if classes is not None:
        dtype = df.schema[label].dataType.simpleString()
        wanted = df.sparkSession.range(len(classes)).select(
            F.element_at(F.array(*[F.lit(c) for c in classes]), (F.col("id") + 1).cast("int")).cast(dtype).alias(label))
        counts = wanted.join(counts, label, "left").select(label, F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", round_half_even(F.col("n") / total, digits).alias("share"))


def accuracy(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """``n_rows`` scored pairs and the exact share where prediction equals label.

    Pairs with a null side are skipped and not counted.
    """
    pair = df.where(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    return pair.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
    )


def miss_report(df: DataFrame, prediction: str, label: str, digits: int = 3) -> DataFrame:
    """Misses per true ±1 class as shares of all rows, and the accuracy they imply.

    ``miss_neg`` counts rows labelled −1 whose class is not −1 and ``miss_pos``
    rows labelled +1 whose class is not +1; a class of 0 misses for both.
    Shares are rounded (ties to even) and the accuracy is 1 minus the two
    rounded shares.  Labels other than ±1 make the query fail.
    """
    p, y = F.col(prediction), F.col(label)
    agg = df.where(p.isNotNull() & y.isNotNull()).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((y == -1) & (p != -1)).alias("neg_miss"),
        F.count_if((y == 1) & (p != 1)).alias("pos_miss"),
        F.count_if(~y.isin(-1, 1)).alias("bad_labels"),
    )
    miss_neg = round_half_even(F.col("neg_miss") / F.col("n_rows"), digits)
    miss_pos = round_half_even(F.col("pos_miss") / F.col("n_rows"), digits)
    checked = F.when(F.col("bad_labels") > 0, F.raise_error(F.lit("miss report needs labels of -1 and +1")))
    return agg.select(
        F.col("n_rows"),
        F.coalesce(checked.cast("double"), miss_neg).alias("miss_neg"),
        miss_pos.alias("miss_pos"),
        round_half_even(F.lit(1.0) - miss_neg - miss_pos, digits).alias("accuracy"),
    )


def feature_extent(df: DataFrame, cols: Sequence[str], pad: float = 10.0) -> DataFrame:
    """One row per feature: minimum minus ``pad`` and maximum plus ``pad``."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"),
                              (F.col(f"lo_{c}") - F.lit(pad)).alias("lo"),
                              (F.col(f"hi_{c}") + F.lit(pad)).alias("hi")) for c in cols])
    return wide.select(F.inline(rows))
