"""Mean face and face basis kept current while images stream in.

What a basis needs to know of the images so far is their number, their mean
and the triangular factor R of the centred images, at most as many rows as
an image has pixels.  Each batch is reduced to the same three by the
executors and merged with the previous ones, so earlier images are never
read again and the result is that of one fit on all images.

The three are written as a version named by the batch id, which a replayed
batch derives again from the version before it, so a restart neither
loses nor doubles images.  An image delivered again counts once: the
streaming state keeps every ``image_id`` seen.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statspark.operators.basis import Basis, checked_mean, orient, tsqr_r
from statspark.session import materialize, work_dir
from statspark.streaming.common import file_stream, read_version, run_until_drained, write_version

RCOND = 1e-6


@dataclass(frozen=True)
class Moments:
    """Number of vectors, their mean, and R with RᵀR = Σ (x − mean)(x − mean)ᵀ."""
    n: int
    mean: np.ndarray
    factor: np.ndarray

    @staticmethod
    def of(df: DataFrame, col: str) -> Moments:
        """The moments of a table's vectors, by one pass for the mean and one for the factor."""
        d, mean, n = checked_mean(df, col)
        return Moments(n, mean, tsqr_r(df, col, d, mean))

    def merged(self, other: Moments) -> Moments:
        """The moments of both sets of vectors together."""
        n = self.n + other.n
        apart = np.sqrt(self.n * other.n / n) * (other.mean - self.mean)
        factor = np.linalg.qr(np.vstack([self.factor, other.factor, apart]), mode="r")
        return Moments(n, self.mean + (other.mean - self.mean) * (other.n / n), factor)

    def basis(self, rcond: float = RCOND) -> Basis:
        """Components with σ of at least ``rcond·σ₁``, by descending σ."""
        _, s, vt = np.linalg.svd(self.factor, full_matrices=False)
        kept = (s > 0) & (s >= rcond * s[0])
        return Basis(self.mean, s[kept], orient(vt[kept]), self.n)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``(n, row, vector)``: the mean as row 0, then the factor."""
        rows = [self.mean, *self.factor]
        return spark.createDataFrame(pa.table({"n": pa.array([self.n] * len(rows), pa.int64()),
                                               "row": pa.array(range(len(rows)), pa.int32()),
                                               "vector": pa.array(rows, pa.list_(pa.float64()))}))

    @staticmethod
    def from_frame(df: DataFrame) -> Moments:
        rows = df.orderBy("row").toPandas()
        vectors = np.vstack(rows["vector"].to_list())
        return Moments(int(rows["n"][0]), vectors[0], vectors[1:])


def valid_images(stream: DataFrame) -> DataFrame:
    """Complete images, each once (works on a stream or a table)."""
    whole = F.size("pixels") == F.col("height") * F.col("width")
    return stream.where(F.col("pixels").isNotNull() & whole).select("image_id", "pixels").dropDuplicates(["image_id"])


def start_basis(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Start (or resume) the query; it stops when the input is drained."""
    root = os.path.join(out_dir, "moments")

    def merge(batch: DataFrame, batch_id: int) -> None:
        images = materialize(batch.select("pixels"))
        if images.isEmpty():
            return
        moments = Moments.of(images, "pixels")
        previous = read_version(batch.sparkSession, root, before=batch_id)
        if previous is not None:
            moments = Moments.from_frame(previous).merged(moments)
        state = moments.to_frame(batch.sparkSession)
        write_version(state, root, batch_id)
        write_version(state.where("row = 0").select(F.col("n").alias("n_images"), F.col("vector").alias("mean")),
                      os.path.join(out_dir, "mean"), batch_id)

    return (valid_images(file_stream(spark, source, max_files_per_trigger)).writeStream
            .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
            .foreachBatch(merge).trigger(availableNow=True).start())


def read_mean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current mean image: ``n_images, mean``."""
    mean = read_version(spark, os.path.join(out_dir, "mean"))
    if mean is None:
        raise ValueError(f"no images under {out_dir!r} yet")
    return mean


def read_basis(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current basis, one row per component: ``component, sigma, vector, n_images``; no rows before the first image."""
    state = read_version(spark, os.path.join(out_dir, "moments"))
    if state is None:
        return spark.createDataFrame([], "component int, sigma double, vector array<double>, n_images long")
    basis = Moments.from_frame(state).basis()
    return basis.to_frame(spark).withColumn("n_images", F.lit(basis.n_samples).cast("long"))


def run_basis(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the input through the query and return the current basis."""
    run_until_drained(start_basis(spark, source, out_dir, max_files_per_trigger))
    return read_basis(spark, out_dir)


def face_basis_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream ``face_images`` into the basis of all valid images and return it."""
    return run_basis(spark, f"{data_dir.rstrip('/')}/face_images.parquet", out_dir or work_dir(spark, "face_basis_stream"))
