"""Parquet tables laid out as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table from a data folder.

    Column pruning and filter pushdown reach the scan because every job
    expresses its work as DataFrame operations on top of this reader.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
