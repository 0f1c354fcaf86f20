"""Deduplication and quarantine of raw rows.

Raw tables repeat whole rows (re-sent readings, re-delivered trials).  A
dedup on the key is an aggregate with a map-side partial step, so a key that
holds a large share of the rows is collapsed inside each task before the
shuffle.  Rows that fail a check go to a quarantine table with the first
failing reason; every key lands on exactly one side.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key value; the input promises that rows sharing a key are copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def reason_column(checks: Sequence[tuple[str, Column]]) -> Column:
    """First failing check's reason, or null when every check passes.

    ``checks`` pairs a reason with a Column that is true when the row is bad.
    """
    expr = None
    for reason, bad in checks:
        bad = F.coalesce(bad, F.lit(True))
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def split_quarantine(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into clean rows and quarantined rows with a ``reason`` column."""
    tagged = df.withColumn("reason", reason_column(checks))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def any_null(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is null."""
    expr = F.lit(False)
    for c in cols:
        expr = expr | F.col(c).isNull()
    return expr


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and read it back.

    An existing ``path`` is an error: tables are never overwritten, so a
    rerun writes to a new folder (the jobs pick a fresh one by default).
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clean_and_quarantine(df: DataFrame, checks: Sequence[tuple[str, Column]], out: str,
                               clean_cols: Sequence[str]) -> DataFrame:
    """Write failing rows (with ``reason``) to ``out/quarantine`` and the rest to ``out/clean``.

    Returns the clean table read back.  The tagged rows are kept (in memory,
    spilling to local disk) across the two writes, so the input's plan,
    typically a scan and a dedup shuffle, runs once; blocks lost with an
    executor are recomputed from that plan.
    """
    tagged = df.withColumn("reason", reason_column(checks)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(tagged.where(F.col("reason").isNotNull()), os.path.join(out, "quarantine"))
        return write_table(tagged.where(F.col("reason").isNull()).select(*clean_cols), os.path.join(out, "clean"))
    finally:
        tagged.unpersist()
