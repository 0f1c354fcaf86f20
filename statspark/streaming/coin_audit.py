"""The first/random/minimum concentration audit kept current on a trial stream.

The per-unit totals come from the trial-rate stream.  After each batch the
audit curve is recomputed from the current per-unit table and written as a
new version named by the batch id; readers take the newest finished version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statspark.plans.trials import RANDOM_SEED, audit_curve
from statspark.streaming.common import read_version, run_until_drained, write_version
from statspark.streaming.trial_rates import LATENESS, read_unit_rates, start_unit_rates


def start_audit(spark: SparkSession, source: str, runs: DataFrame, out_dir: str,
                max_files_per_trigger: int | None = None, lateness: str = LATENESS, seed: int = RANDOM_SEED):
    """Start (or resume) the audit query; it stops when the input is drained."""
    def rewrite_curve(session: SparkSession, batch_id: int) -> None:
        curve = audit_curve(read_unit_rates(session, out_dir), runs, seed)
        write_version(curve, os.path.join(out_dir, "curve"), batch_id)
    return start_unit_rates(spark, source, out_dir, max_files_per_trigger, lateness, after_batch=rewrite_curve)


def read_curve(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest finished version of the audit curve."""
    curve = read_version(spark, os.path.join(out_dir, "curve"))
    if curve is None:
        raise ValueError(f"no audit curve under {out_dir!r} yet")
    return curve


def run_audit(spark: SparkSession, source: str, runs: DataFrame, out_dir: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the input through the audit query and return the current curve."""
    run_until_drained(start_audit(spark, source, runs, out_dir, max_files_per_trigger))
    return read_curve(spark, out_dir)


def coin_audit_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream ``coin_trials`` (with the static ``trial_runs``) and return the current audit curve."""
    from statspark.plans.trials import run_rates
    from statspark.session import work_dir
    out = out_dir or work_dir(spark, "coin_audit_stream")
    return run_audit(spark, f"{data_dir.rstrip('/')}/coin_trials.parquet", run_rates(spark, data_dir), out)
