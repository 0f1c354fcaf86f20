"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream over ``path`` with the schema of the files already there.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def _stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder, or a single file as a glob."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def run_until_drained(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(updates: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The newest row per key from an append-only table of updates."""
    value_cols = [c for c in updates.columns if c not in keys and c != order]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(order)).alias("v"))
    return latest.select(*keys, "v.*")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as a new attempt of ``version`` under ``root``, then mark it finished.

    Each attempt gets its own folder and nothing is overwritten or deleted: a
    replayed batch writes a second, identical attempt.  The marker row is
    written only after the data, so readers never see a half-written attempt.
    """
    attempt = uuid.uuid4().hex
    df.write.parquet(os.path.join(root, "data", f"version={version}", f"attempt={attempt}"))
    marker = df.sparkSession.createDataFrame([(int(version), attempt)], "version long, attempt string")
    marker.write.parquet(os.path.join(root, "finished", f"{version}-{attempt}"))


def read_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest finished version under ``root`` (below ``before`` when given), or None."""
    try:
        marks = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(root, "finished"))
    except AnalysisException:
        return None
    if before is not None:
        marks = marks.where(F.col("version") < before)
    # one marker row per finished attempt: a small table, read on the driver
    best = marks.orderBy(F.col("version").desc(), F.col("attempt")).limit(1).collect()
    if not best:
        return None
    v, a = best[0]["version"], best[0]["attempt"]
    return spark.read.parquet(os.path.join(root, "data", f"version={v}", f"attempt={a}"))
