"""Room occupancy jobs: one sensor reading per room and minute.

Clean readings are ``occupancy_readings`` counted once per ``reading_id``
(re-sent readings are whole-row copies) whose ``date`` text, trimmed, parses
as ``year-month-day hour:minute:second`` (zero padding optional) and whose
five sensors and occupancy are all present.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statspark.functions.scalar import linear_score, parse_timestamp, round_half_even, time_parts
from statspark.models.probit import probit_fit
from statspark.models.svm import svm_fit_subgradient, svm_objective
from statspark.models.tree import tree_fit, tree_predict
from statspark.operators.cleaning import any_null, dedupe, split_quarantine, write_clean_and_quarantine, write_table
from statspark.operators.joins import pair_predictions
from statspark.operators.metrics import class_balance
from statspark.operators.prepare import drop_columns, pm_one_label
from statspark.operators.runs import unbroken_runs
from statspark.operators.split import split_train_test, split_train_val_test
from statspark.plans.evaluation import (holdout_evaluation, leave_group_out_evaluation, model_competition, new_rows_evaluation,
                                       time_feature_ablation, walk_forward_evaluation)
from statspark.session import materialize, work_dir
from statspark.sources.csv import scan_csv_header
from statspark.sources.tables import read_table
from statspark.streaming.occupancy_scoring import STREAM_FEATURES, STREAM_SVM

KEY = "reading_id"
SENSORS = ("temperature", "humidity", "light", "co2", "humidity_ratio")
TIME_FEATURES = ("day", "hour", "minute", "second")
LABEL = "occupancy"
BOOKKEEPING = ("room_id", "source_file", "row_no", "date")
RAW_COLUMNS = (KEY, "room_id", "source_file", "row_no", "date", *SENSORS, LABEL)
CLEAN_COLUMNS = (KEY, "room_id", "source_file", "row_no", "ts", *SENSORS, LABEL)

# The CSV layout of a readings file: a blank leading name for the line number.
CSV_SCHEMA = ("Column1 bigint, date string, Temperature double, Humidity double, Light double, "
              "CO2 double, HumidityRatio double, Occupancy int")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "occupancy_readings").select(*RAW_COLUMNS)


def checked_rows(raw: DataFrame) -> tuple[DataFrame, list]:
    """One row per reading with the parsed time, and the checks that send a row to quarantine."""
    parsed = dedupe(raw, KEY).withColumn("ts", parse_timestamp("date"))
    return parsed, [("bad date", F.col("ts").isNull()), ("missing value", any_null([*SENSORS, LABEL]))]


def clean_and_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per reading; bad times and missing values go to quarantine with a reason."""
    return split_quarantine(*checked_rows(raw))


def clean_readings(spark: SparkSession, data_dir: str, keep_date: bool = False) -> DataFrame:
    """Clean readings with the parsed time ``ts``; filters run before the dedup.

    ``keep_date`` keeps the raw ``date`` text beside ``ts``.
    """
    raw = _raw(spark, data_dir).where(~any_null([*SENSORS, LABEL]))
    parsed = raw.withColumn("ts", parse_timestamp("date")).where(F.col("ts").isNotNull())
    cols = [*CLEAN_COLUMNS, "date"] if keep_date else list(CLEAN_COLUMNS)
    return dedupe(parsed, KEY).select(*cols)


def occupancy_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean readings table and the quarantine; return the clean table."""
    out = out_dir or work_dir(spark, "occupancy_ingest")
    rows, checks = checked_rows(_raw(spark, data_dir))
    return write_clean_and_quarantine(rows, checks, out, CLEAN_COLUMNS)


def occupancy_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share (3 digits, ties to even) of each occupancy class."""
    return class_balance(clean_readings(spark, data_dir), LABEL, classes=(0, 1))


def occupancy_room_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: clean readings, occupied readings and the occupied share (3 digits, ties to even).

    Rooms differ widely in reading counts and occupancy; a model trained on
    all rooms is dominated by the busiest, so this is the first check before
    a split.  One grouped aggregate with a map-side partial step, so a room
    holding most readings costs no more than any other.
    """
    clean = clean_readings(spark, data_dir)
    per_room = clean.groupBy("room_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(F.col(LABEL) == 1).alias("n_occupied"))
    return per_room.select("room_id", "n", "n_occupied",
                           round_half_even(F.col("n_occupied") / F.col("n"), 3).alias("share"))


def occupied_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings taken while the room was occupied."""
    clean = clean_readings(spark, data_dir)
    return clean.where(F.col(LABEL) == 1).select(KEY, "room_id", "ts", *SENSORS)


def occupancy_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed time and its day, hour, minute and second for every reading (null when unparsable)."""
    readings = dedupe(_raw(spark, data_dir).select(KEY, "date"), KEY)
    parsed = readings.withColumn("ts", parse_timestamp("date"))
    return time_parts(parsed, "ts").select(KEY, "ts", *TIME_FEATURES)


def occupancy_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input: the five sensors as one vector and the ±1 label."""
    kept = drop_columns(clean_readings(spark, data_dir, keep_date=True), [*BOOKKEEPING, "ts"])
    return kept.select(KEY, F.array(*[F.col(c).cast("double") for c in SENSORS]).alias("features"),
                       pm_one_label(LABEL).alias("label"))


def occupancy_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshuffled 70/20/10 split keeping key order: earliest readings train."""
    keys = materialize(clean_readings(spark, data_dir).select(KEY))
    return split_train_val_test(keys, KEY, shuffle=False).select(KEY, "split")


def scaled_sensor_features(clean: DataFrame) -> DataFrame:
    """``x1 = (co2 − 700)/300``, ``x2 = (light − 200)/200`` and the ±1 label ``y``."""
    return clean.select(((F.col("co2") - 700.0) / 300.0).alias("x1"),
                        ((F.col("light") - 200.0) / 200.0).alias("x2"),
                        pm_one_label(LABEL).alias("y"))


def occupancy_svm_subgradient(spark: SparkSession, data_dir: str, steps: int = 20, lr: float = 0.5,
                              lam: float = 0.01) -> DataFrame:
    """Twenty full-batch subgradient steps on two scaled sensors, from zero."""
    data = materialize(scaled_sensor_features(clean_readings(spark, data_dir)))
    model = svm_fit_subgradient(data, ["x1", "x2"], "y", lam=lam, lr=lr, steps=steps)
    obj = svm_objective(data, ["x1", "x2"], "y", model, lam)
    return obj.select(F.lit(model.w[0]).alias("w1"), F.lit(model.w[1]).alias("w2"),
                      F.lit(model.b).alias("b"), "objective")


def occupancy_probit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised probit with intercept on the five sensors; coefficients, log-likelihood, convergence."""
    clean = materialize(clean_readings(spark, data_dir).select(*SENSORS, LABEL))
    m = probit_fit(clean, SENSORS, LABEL)
    return spark.createDataFrame(
        [(m.intercept, *m.coefficients, m.loglik, m.converged)],
        "intercept double, c1 double, c2 double, c3 double, c4 double, c5 double, loglik double, "
        "converged boolean")


def occupancy_tree_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy tree fitted on the 80% training split; occupancy of every test reading."""
    clean = materialize(clean_readings(spark, data_dir).select(KEY, *SENSORS, LABEL))
    split = materialize(split_train_test(clean, KEY, 0.8, seed=123))
    model = tree_fit(split.where(F.col("split") == "train"), SENSORS, LABEL)
    return tree_predict(split.where(F.col("split") == "test"), SENSORS, model).select(KEY, "prediction", LABEL)


def occupancy_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVM, probit and tree on one 80/20 split of clean readings: test misses and accuracy."""
    clean = materialize(clean_readings(spark, data_dir).select(KEY, *SENSORS, LABEL))
    return holdout_evaluation(clean, KEY, SENSORS, LABEL)


def occupancy_model_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three models on a 70/20/10 split of clean readings; the validation winner is tested once."""
    clean = materialize(clean_readings(spark, data_dir).select(KEY, *SENSORS, LABEL))
    return model_competition(clean, KEY, SENSORS, LABEL)


def occupancy_time_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVM test accuracy with and without day, hour, minute and second on one split."""
    return time_feature_ablation(clean_readings(spark, data_dir), KEY, "ts", SENSORS, LABEL)


def occupancy_csv_load(spark: SparkSession, path: str) -> DataFrame:
    """Occupancy CSV files with a blank first header field, read as ``Column1``."""
    return scan_csv_header(spark, path, CSV_SCHEMA)


def building_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of one building, each once, without those that miss a sensor or the occupancy."""
    rows = read_table(spark, data_dir, "building_readings").select(KEY, "room_no", "measured_at", *SENSORS, LABEL)
    return dedupe(rows.where(~any_null([*SENSORS, LABEL])), KEY)


def occupancy_room_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three models trained on all rooms of a building but one and tested on that room, for each room."""
    return leave_group_out_evaluation(building_readings(spark, data_dir), "room_no", SENSORS, LABEL)


def occupancy_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three models trained on everything before a month and tested on that month, for each month but the first."""
    clean = building_readings(spark, data_dir).withColumn("month", F.trunc("measured_at", "month"))
    return walk_forward_evaluation(clean, "month", SENSORS, LABEL)


def occupancy_stay_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay in a room, and how many seconds pass until the deployed model reports the room as occupied."""
    reported = linear_score(STREAM_FEATURES, STREAM_SVM.w, STREAM_SVM.b) >= 0
    stays = unbroken_runs(clean_readings(spark, data_dir), "room_id", "ts", KEY, F.col(LABEL) == 1, reported)
    return stays.select(F.col("first_key").alias("first_reading_id"), "room_id", "started_at", "ended_at",
                        F.col("n").alias("n_readings"), F.col("n_noticed").alias("n_detected"),
                        F.col("noticed_at").alias("detected_at"),
                        F.timestamp_diff("SECOND", "started_at", "noticed_at").alias("delay_s"))


def occupancy_second_file_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Three models fitted on one file of readings and tested on the readings of another that the first does not hold."""
    return new_rows_evaluation(train, test, SENSORS, LABEL)


def occupancy_accuracy_by_day(predictions: DataFrame, labels: DataFrame, out_dir: str | None = None) -> DataFrame:
    """How many of each day's stored predictions have a label by now, and how many of those are right.

    ``predictions`` has ``reading_id, day, prediction`` and ``labels`` has
    ``reading_id, label``; either may repeat readings.  The matched pairs are
    written to ``out_dir/pairs``.
    """
    paired = materialize(pair_predictions(predictions, labels, KEY))
    write_table(paired.where(F.col("label").isNotNull()).select(KEY, "prediction", "label"),
                f"{out_dir or work_dir(predictions.sparkSession, 'accuracy_by_day')}/pairs")
    days = paired.groupBy("day").agg(F.count(F.lit(1)).alias("n_predicted"), F.count("label").alias("n_matched"),
                                     F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
    return days.withColumn("accuracy", F.when(F.col("n_matched") > 0, F.col("n_correct") / F.col("n_matched")))
