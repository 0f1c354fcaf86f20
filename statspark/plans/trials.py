"""Coin-trial jobs: concentration of observed rates and selection bias.

Clean trials are ``coin_trials`` counted once per ``trial_id`` (re-delivered
trials are whole-row copies) with a non-null outcome.  A unit is
``(run_id, unit_id)``; its rate is successes over its clean trials.  The true
rate ``mu`` of each run comes from ``trial_runs``.

The audit picks, per run, the first unit (lowest id), one unit at random
(seeded) and the unit with the lowest rate, and compares how often each
pick's deviation ``|rate − mu|`` exceeds ε with Hoeffding's bound
``2·exp(−2ε²N)``.  Picking the minimum breaks the bound; the other two obey it.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statspark.functions.scalar import abs_deviation, epsilon_grid_value, hoeffding_bound
from statspark.operators.cleaning import dedupe, write_clean_and_quarantine
from statspark.operators.curves import EPS_HI, EPS_POINTS, exceedance_curve, histogram
from statspark.operators.joins import broadcast_if_small
from statspark.operators.picks import pick_all, pick_first, pick_min, pick_random, unit_rates
from statspark.session import materialize, work_dir
from statspark.sources.tables import read_table

TRIAL_COLUMNS = ("trial_id", "run_id", "unit_id", "flip_no", "outcome", "recorded_at")
PICK_COLUMNS = ("unit_id", "n_trials", "rate")
RANDOM_SEED = 1234
STRATEGIES = ("first", "random", "min")


def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coin_trials")


def run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(run_id, mu)`` of every run; one row per run, so small beside the trials."""
    return read_table(spark, data_dir, "trial_runs").select("run_id", "mu")


def clean_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trials; the outcome filter reaches the scan before the dedup shuffle."""
    t = _trials(spark, data_dir).select(*TRIAL_COLUMNS).where(F.col("outcome").isNotNull())
    return dedupe(t, "trial_id")


def trial_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean trials with their run's ``mu`` and a quarantine; return the clean table.

    Late trials are kept.  Trials with a null outcome or a run missing from
    ``trial_runs`` are quarantined with the reason.
    """
    out = out_dir or work_dir(spark, "trial_ingest")
    raw = dedupe(_trials(spark, data_dir).select(*TRIAL_COLUMNS, "received_at"), "trial_id")
    runs = broadcast_if_small(run_rates(spark, data_dir))
    joined = raw.join(runs, "run_id", "left")
    checks = [("missing outcome", F.col("outcome").isNull()), ("unknown run", F.col("mu").isNull())]
    return write_clean_and_quarantine(joined, checks, out, [*TRIAL_COLUMNS, "mu"])


def units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: ``n_trials``, ``n_success`` and ``rate``."""
    return unit_rates(clean_trials(spark, data_dir))


def trial_unit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials, successes and success rate of every unit in every run."""
    return units(spark, data_dir).select("run_id", "unit_id", "n_trials", "n_success", "rate")


def trial_first_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's unit with the lowest id, with its trial count and rate."""
    return pick_first(units(spark, data_dir), "run_id", "unit_id", PICK_COLUMNS)


def trial_random_unit(spark: SparkSession, data_dir: str, seed: int = RANDOM_SEED) -> DataFrame:
    """One unit per run chosen uniformly with a fixed seed."""
    return pick_random(units(spark, data_dir), "run_id", "unit_id", PICK_COLUMNS, seed=seed)


def trial_min_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's unit with the lowest rate, ties to the lowest unit id."""
    return pick_min(units(spark, data_dir), "run_id", "rate", "unit_id", PICK_COLUMNS)


def _with_mu(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return df.join(broadcast_if_small(run_rates(spark, data_dir)), "run_id")


def trial_delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of delivery delay: trials per whole hour between recording and delivery.

    Counts each trial once (repeated deliveries dropped; null outcomes kept,
    since lateness is about delivery).  ``late_hours`` is the delay rounded
    down to whole hours (negative when a clock runs ahead), with the share of
    all trials and the running share; the streaming jobs allow 72 hours, and
    the running share at 72 tells how much of the input that covers.
    """
    t = dedupe(_trials(spark, data_dir).select("trial_id", "recorded_at", "received_at"), "trial_id")
    # both times are wall-clock times without a zone; the difference is taken
    # on the wall clock, independent of the session time zone
    delay = F.expr("timestampdiff(MICROSECOND, recorded_at, received_at)") / F.lit(3_600_000_000.0)
    hours = t.groupBy(F.floor(delay).cast("long").alias("late_hours")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    running = F.sum("n").over(Window.orderBy("late_hours").rowsBetween(Window.unboundedPreceding, 0))
    # one row per distinct hour: a bounded table, so the unpartitioned windows are safe
    return hours.select("late_hours", "n", (F.col("n") / total).alias("share"), (running / total).alias("cumulative"))


def trial_unit_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all units whose rate strays from their run's ``mu`` by more than ε."""
    u = _with_mu(units(spark, data_dir), spark, data_dir)
    dev = u.select(abs_deviation("rate", "mu").alias("dev"))
    return exceedance_curve(dev, "dev").select("eps", "exceedance")


def picks_with_mu(unit_table: DataFrame, runs: DataFrame, seed: int = RANDOM_SEED) -> DataFrame:
    """Per run: ``mu`` and the ``first``, ``random`` and ``min`` pick structs."""
    picks = pick_all(unit_table, "run_id", "unit_id", "rate", PICK_COLUMNS, seed)
    return picks.join(broadcast_if_small(runs), "run_id")


def run_picks(spark: SparkSession, data_dir: str, seed: int = RANDOM_SEED) -> DataFrame:
    """Per run: ``mu`` and the ``first``, ``random`` and ``min`` pick structs."""
    return picks_with_mu(units(spark, data_dir), run_rates(spark, data_dir), seed)


def _long_deviations(picks: DataFrame, strategies=STRATEGIES) -> DataFrame:
    """One row per (run, strategy) with the pick's deviation and trial count."""
    rows = F.array(*[F.struct(F.lit(s).alias("strategy"),
                              abs_deviation(F.col(f"{s}.rate"), F.col("mu")).alias("dev"),
                              F.col(f"{s}.n_trials").alias("n_trials")) for s in strategies])
    return picks.select("run_id", "mu", F.inline(rows))


def _wide_curve(curve: DataFrame, keys: list[str], strategies=STRATEGIES) -> DataFrame:
    return (curve.groupBy(*keys, "i", "eps").pivot("strategy", list(strategies))
            .agg(F.first("exceedance"))
            .withColumnsRenamed({s: f"{s}_exceedance" for s in strategies}))


def coin_concentration_audit(spark: SparkSession, data_dir: str, seed: int = RANDOM_SEED) -> DataFrame:
    """Exceedance curves of the first, random and minimum picks beside Hoeffding's bound.

    ``N`` in the bound is the smallest trial count among all first and
    minimum picks; the bound is not capped at 1.
    """
    return audit_curve(units(spark, data_dir), run_rates(spark, data_dir), seed)


def concentration_audit(trials: DataFrame, runs: DataFrame, seed: int = RANDOM_SEED) -> DataFrame:
    """Exceedance curves of the first, random and minimum unit beside the bound, from clean trials.

    ``trials`` has ``run_id``, ``unit_id`` and a 0/1 ``outcome`` (nulls are
    skipped); ``runs`` has ``run_id`` and the true rate ``mu``.
    """
    return audit_curve(unit_rates(trials), runs, seed)


def audit_curve(unit_table: DataFrame, runs: DataFrame, seed: int = RANDOM_SEED) -> DataFrame:
    """The first/random/minimum exceedance curves and the bound from a per-unit table.

    The picks (one row per run) are written once: the bound's trial count
    and the curves both read them, so the per-unit table is computed once.
    """
    long = _long_deviations(materialize(picks_with_mu(unit_table, runs, seed)))
    n_min = long.where(F.col("strategy") != "random").agg(F.min("n_trials")).collect()[0][0]
    curve = _wide_curve(exceedance_curve(long, "dev", by=["strategy"]), [])
    return curve.select("eps", "first_exceedance", "random_exceedance", "min_exceedance",
                        hoeffding_bound("eps", int(n_min) if n_min is not None else 0).alias("bound"))


def run_audit_summary(unit_table: DataFrame, runs: DataFrame, seed: int = RANDOM_SEED) -> DataFrame:
    """Per run: unit and trial counts and each pick's unit, trial count and deviation from ``mu``.

    The counts ride in the same per-run aggregate as the three picks, so the
    unit table is shuffled once, after each task has reduced its units to one
    candidate row per run.
    """
    picks = pick_all(unit_table, "run_id", "unit_id", "rate", PICK_COLUMNS, seed,
                     extra=(F.count(F.lit(1)).alias("n_units"), F.sum("n_trials").alias("n_trials")))
    with_mu = picks.join(broadcast_if_small(runs), "run_id")
    cols = []
    for s in STRATEGIES:
        cols += [F.col(f"{s}.unit_id").alias(f"{s}_unit"), F.col(f"{s}.n_trials").alias(f"{s}_trials"),
                 abs_deviation(F.col(f"{s}.rate"), F.col("mu")).alias(f"{s}_dev")]
    return with_mu.select("run_id", "mu", "n_units", F.col("n_trials").cast("long"), *cols)


def trial_run_audit_summary(spark: SparkSession, data_dir: str, seed: int = RANDOM_SEED) -> DataFrame:
    """The table behind the audit curves: one row per run with its three picks' deviations.

    Columns: ``run_id, mu, n_units, n_trials`` (clean trials of the run),
    then for ``first``, ``random`` and ``min``: the picked unit, its trial
    count and ``|rate − mu|``.  Reading it beside the curves shows which runs
    push the minimum pick past Hoeffding's bound.
    """
    return run_audit_summary(units(spark, data_dir), run_rates(spark, data_dir), seed)


def trial_audit_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit per true-rate group: first and minimum exceedance beside the bound."""
    long = _long_deviations(run_picks(spark, data_dir), ("first", "min"))
    curve = _wide_curve(exceedance_curve(long, "dev", by=["mu", "strategy"], count_col="n_runs"),
                        ["mu", "n_runs"], ("first", "min"))
    n_per_mu = long.groupBy("mu").agg(F.min("n_trials").alias("__n"))
    return curve.join(n_per_mu, "mu").select(
        "mu", "eps", "n_runs", "first_exceedance", "min_exceedance",
        hoeffding_bound("eps", "__n").alias("bound"))


def trial_rate_histogram(spark: SparkSession, data_dir: str, bins: int = 11) -> DataFrame:
    """Eleven equal-width bins of first-unit and minimum-rate unit rates across runs."""
    picks = pick_all(units(spark, data_dir), "run_id", "unit_id", "rate", PICK_COLUMNS, RANDOM_SEED)
    rows = F.array(*[F.struct(F.lit(s).alias("series"), F.col(f"{s}.rate").alias("rate"))
                     for s in ("first", "min")])
    series = picks.select(F.inline(rows))
    return histogram(series, "rate", "series", bins)


def hoeffding_bound_curve(spark: SparkSession, data_dir: str, hi: float = EPS_HI,
                          points: int = EPS_POINTS) -> DataFrame:
    """Hoeffding's bound over the ε grid for each trial count present among units."""
    counts = units(spark, data_dir).groupBy(F.col("n_trials").alias("n")).agg(
        F.count(F.lit(1)).alias("n_units"))
    grid = counts.select("n", "n_units", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    grid = grid.withColumn("eps", epsilon_grid_value("i", hi, points))
    return grid.select("n", "eps", "n_units", hoeffding_bound("eps", "n").alias("bound"))


def trial_rig_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rig's success rate over all its runs against the rate its runs were set up with, beside Hoeffding's bound.

    Rig names agree whatever their case and outer white space; null and blank
    names are one rig, shown as the empty string.  Trials are summed per run
    before they meet the runs, so a run or rig with most of the trials costs no
    more than another.
    """
    name = F.lower(F.regexp_replace("rig", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    runs = read_table(spark, data_dir, "trial_runs").select("run_id", "mu", F.coalesce(name, F.lit("")).alias("rig"))
    per_run = clean_trials(spark, data_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.sum("outcome").alias("heads"))
    n = F.sum("n")
    rigs = per_run.join(broadcast_if_small(runs), "run_id").groupBy("rig").agg(
        F.count(F.lit(1)).alias("n_runs"), n.alias("n_trials"), (F.sum("heads") / n).alias("success_rate"),
        (F.sum(F.col("n") * F.col("mu")) / n).alias("expected_rate"))
    rigs = rigs.withColumn("deviation", abs_deviation("success_rate", F.col("expected_rate")))
    return rigs.withColumn("bound", hoeffding_bound("deviation", F.col("n_trials")))


def trial_lowest_unit_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's unit of lowest rate in the first half of its trials, and its rate in the second half.

    A pick by the lowest rate is biased; trials that had no part in the pick
    show the unit's real rate.  Both rates stand beside Hoeffding's bound.
    """
    trials = clean_trials(spark, data_dir)
    unit = Window.partitionBy("run_id", "unit_id")
    place, n = F.row_number().over(unit.orderBy("flip_no", "trial_id")), F.count(F.lit(1)).over(unit)
    first = trials.select("run_id", "unit_id", "outcome", (place <= F.floor(n / 2)).alias("first"))
    heads = F.col("outcome").cast("double")
    halves = first.groupBy("run_id", "unit_id").agg(
        F.count_if("first").alias("n_pick"), F.avg(F.when(F.col("first"), heads)).alias("pick_rate"),
        F.count_if(~F.col("first")).alias("n_check"), F.avg(F.when(~F.col("first"), heads)).alias("check_rate"))
    picked = pick_min(halves.where("n_pick > 0"), "run_id", "pick_rate", "unit_id",
                      ("unit_id", "n_pick", "pick_rate", "n_check", "check_rate"))
    bounds = {f"{half}_bound": hoeffding_bound(F.col(f"{half}_rate") - F.col("mu"), F.col(f"n_{half}")) for half in ("pick", "check")}
    return _with_mu(picked, spark, data_dir).withColumns(bounds).drop("mu")
