"""Score room readings as they arrive with a fixed linear SVM.

Each reading is parsed and checked like a clean reading, deduplicated on
``reading_id`` across all batches (the streaming state keeps every id seen,
so a re-sent reading is dropped however late it comes), scored and appended
to a parquet table.  The file sink and the checkpoint together make the
output exactly-once: after a stop, the restarted query resumes from the
last committed batch without losing or doubling readings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statspark.functions.scalar import linear_score, parse_timestamp
from statspark.models.svm import SvmModel
from statspark.operators.cleaning import any_null
from statspark.operators.prepare import pm_one_label
from statspark.streaming.common import file_stream, run_until_drained

SENSORS = ("temperature", "humidity", "light", "co2", "humidity_ratio")
# Fixed scoring model on (light, co2): score = 0.01·light + 0.002·co2 − 3.4.
STREAM_SVM = SvmModel((0.01, 0.002), 3.4)
STREAM_FEATURES = ("light", "co2")
OUTPUT_COLUMNS = ("reading_id", "room_id", "ts", "score", "prediction", "truth")


def scored_readings(stream: DataFrame, model: SvmModel = STREAM_SVM) -> DataFrame:
    """Clean, deduplicated and scored readings (works on a stream or a table)."""
    clean = (stream.withColumn("ts", parse_timestamp("date"))
             .where(F.col("ts").isNotNull() & ~any_null([*SENSORS, "occupancy"]))
             .dropDuplicates(["reading_id"]))
    score = linear_score(list(STREAM_FEATURES), model.w, model.b)
    return clean.select(
        "reading_id", "room_id", "ts", score.alias("score"),
        F.when(score >= 0, F.lit(1)).otherwise(F.lit(-1)).cast("int").alias("prediction"),
        pm_one_label("occupancy").alias("truth"))


def start_scoring(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Start (or resume) the scoring query; it stops when the input is drained."""
    stream = file_stream(spark, source, max_files_per_trigger)
    return (scored_readings(stream).writeStream.format("parquet")
            .option("path", os.path.join(out_dir, "scores"))
            .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
            .outputMode("append").trigger(availableNow=True).start())


def run_scoring(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the input through the scoring query and return the output table."""
    run_until_drained(start_scoring(spark, source, out_dir, max_files_per_trigger))
    return read_scores(spark, out_dir)


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed scores (the sink's log hides files of unfinished batches)."""
    return spark.read.parquet(os.path.join(out_dir, "scores")).select(*OUTPUT_COLUMNS)


def occupancy_stream_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream ``occupancy_readings`` through the scoring query; one row per clean reading."""
    from statspark.session import work_dir
    out = out_dir or work_dir(spark, "occupancy_stream_scoring")
    return run_scoring(spark, f"{data_dir.rstrip('/')}/occupancy_readings.parquet", out)
