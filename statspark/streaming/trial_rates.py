"""Per-unit trial counts kept current while trials stream in.

Trials arrive in delivery order, up to 72 hours after they were recorded,
and some are delivered twice.  The stream is watermarked on ``recorded_at``
with that lateness, so duplicates are dropped with state that is released
once no copy can still be on time, and every trial within the lateness
counts.  A running aggregate per unit emits only the units a batch changed;
``foreachBatch`` merges them into the previous per-unit snapshot and writes
the result as a new version named by the batch id.  A replayed batch
writes another, identical attempt of its version (nothing is overwritten),
so restarts neither lose nor double a batch, and readers (and the audit)
read only the newest finished version, so their work grows with the
number of units, not of batches.

The deduplication and the running totals keep state per trial id (within
the lateness) and per unit; sessions built by ``statspark.session`` keep
that state in RocksDB, which spills to local disk instead of holding it
all on the heap.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statspark.streaming.common import file_stream, latest_per_key, read_version, run_until_drained, write_version

LATENESS = "72 hours"
UNIT_KEYS = ["run_id", "unit_id"]


def unit_totals(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Running ``n_trials`` and ``n_success`` per unit over deduplicated clean trials."""
    # watermarks need a zoned timestamp: the recorded wall-clock time is taken
    # as if it were UTC, which keeps every distance between times exact
    # whatever the session time zone
    event_time = F.expr("timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', recorded_at))")
    clean = (stream.where(F.col("outcome").isNotNull())
             .withColumn("__event_time", event_time)
             .withWatermark("__event_time", lateness)
             .dropDuplicatesWithinWatermark(["trial_id"]))
    return clean.groupBy(*UNIT_KEYS).agg(F.count(F.lit(1)).alias("n_trials"),
                                         F.sum(F.col("outcome").cast("long")).alias("n_success"))


def _write_snapshot(out_dir: str, after: Callable[[SparkSession, int], None] | None):
    root = os.path.join(out_dir, "units")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*UNIT_KEYS, "n_trials", "n_success")
        previous = read_version(spark, root, before=batch_id)
        if previous is not None:
            # the running totals of a changed unit replace its older row
            tagged = (previous.withColumn("__new", F.lit(0))
                      .unionByName(changed.withColumn("__new", F.lit(1))))
            changed = latest_per_key(tagged, UNIT_KEYS, order="__new")
        write_version(changed, root, batch_id)
        if after is not None:
            after(spark, batch_id)
    return handle


def start_unit_rates(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                     lateness: str = LATENESS, after_batch: Callable[[SparkSession, int], None] | None = None):
    """Start (or resume) the per-unit query; it stops when the input is drained."""
    totals = unit_totals(file_stream(spark, source, max_files_per_trigger), lateness)
    return (totals.writeStream.outputMode("update")
            .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
            .foreachBatch(_write_snapshot(out_dir, after_batch))
            .trigger(availableNow=True).start())


def read_unit_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current per-unit table: the newest finished snapshot, with the rate."""
    current = read_version(spark, os.path.join(out_dir, "units"))
    if current is None:
        raise ValueError(f"no per-unit snapshot under {out_dir!r} yet")
    current = current.select(*UNIT_KEYS, "n_trials", "n_success")
    return current.withColumn("rate", F.col("n_success") / F.col("n_trials"))


def run_unit_rates(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                   lateness: str = LATENESS) -> DataFrame:
    """Drain the input through the per-unit query and return the per-unit table."""
    run_until_drained(start_unit_rates(spark, source, out_dir, max_files_per_trigger, lateness))
    return read_unit_rates(spark, out_dir)


def trial_rates_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream ``coin_trials`` into the per-unit table and return it."""
    from statspark.session import work_dir
    out = out_dir or work_dir(spark, "trial_rates_stream")
    rates = run_unit_rates(spark, f"{data_dir.rstrip('/')}/coin_trials.parquet", out)
    return rates.select(*UNIT_KEYS, "n_trials", "n_success", "rate")
