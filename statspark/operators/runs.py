"""Unbroken runs of a state in long event histories.

A window over a whole group would put a busy group's entire history into one
task.  Here each day of a group is numbered on its own, and only the runs
that touch the start or the end of a day are joined across days: two rows a
day at most, however many events the day holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unbroken_runs(df: DataFrame, group: str, ts: str, key: str, active: Column, noticed: Column) -> DataFrame:
    """One row per longest run of ``active`` rows of a ``group``, ordered by ``ts``, then ``key``.

    Output: ``group``, ``first_key``, ``started_at``, ``ended_at``, ``n``, and
    for the rows that are also ``noticed``: ``n_noticed`` and
    ``noticed_at``, the time of the first (null if there is none).  Gaps in time do not
    end a run.  ``ts`` and ``key`` hold no nulls; a null ``active`` counts as false.
    """
    rows = df.select(group, ts, key, F.to_date(ts).alias("__day"), F.coalesce(active, F.lit(False)).alias("__on"),
                     F.coalesce(noticed, F.lit(False)).alias("__seen"))
    day = Window.partitionBy(group, "__day")
    # the number of breaks so far; run 0 has none before it on its day
    numbered = rows.withColumn("__run", F.count_if(~F.col("__on")).over(
        day.orderBy(ts, key).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    seen = F.col("__on") & F.col("__seen")
    pieces = numbered.groupBy(group, "__day", "__run").agg(
        F.min(F.when(F.col("__on"), F.struct(ts, key))).alias("first"), F.max(F.when(F.col("__on"), F.col(ts))).alias("ended_at"),
        F.count_if("__on").alias("n"), F.count_if(seen).alias("n_noticed"), F.min(F.when(seen, F.col(ts))).alias("noticed_at"))
    at_edge = (F.col("__run") == 0) | (F.col("__run") == F.max("__run").over(day))
    # a day's last piece is kept even without active rows: it ends what came before
    marked = pieces.withColumn("__inner", F.when(~at_edge, F.col("__day"))).where((F.col("n") > 0) | F.col("__inner").isNull())
    stitched = marked.withColumn("__id", F.count_if(F.col("__run") > 0).over(
        Window.partitionBy(group, "__inner").orderBy("__day", "__run")))
    runs = stitched.groupBy(group, "__inner", "__id").agg(
        F.min("first").alias("first"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n"),
        F.sum("n_noticed").alias("n_noticed"), F.min("noticed_at").alias("noticed_at"))
    return runs.where(F.col("n") > 0).select(group, F.col(f"first.{key}").alias("first_key"),
                                             F.col(f"first.{ts}").alias("started_at"), "ended_at", "n", "n_noticed", "noticed_at")
