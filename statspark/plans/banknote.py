"""Banknote jobs: wavelet statistics of scanned notes, genuine (0) or forged (1).

Clean notes are ``banknote_measures`` counted once per ``note_id`` (repeated
rows are whole-row copies), leaving out rows with a null feature or label.
The features, in order, are variance, skewness, kurtosis and entropy.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statspark.models.probit import ProbitModel, probit_fit, probit_predict
from statspark.models.svm import SvmModel, svm_boundary_2d, svm_boundary_3d, svm_fit, svm_objective, svm_predict
from statspark.models.tree import tree_fit, tree_predict
from statspark.operators.cleaning import any_null, dedupe, split_quarantine, write_clean_and_quarantine
from statspark.operators.metrics import accuracy, class_balance, feature_extent, miss_report
from statspark.operators.prepare import formula_features, pm_one_label, stack_rows
from statspark.operators.split import split_train_test, split_train_val_test
from statspark.plans.evaluation import holdout_evaluation, learning_curve, model_competition, penalty_search
from statspark.session import materialize, work_dir
from statspark.sources.csv import scan_csv_named
from statspark.sources.tables import read_table

FEATURES = ("variance", "skewness", "kurtosis", "entropy")
KEY = "note_id"
LABEL = "label"
COLUMNS = (KEY, *FEATURES, LABEL)

# The fixed SVM used to score notes: weights on the four features and offset.
FIXED_SVM = SvmModel((-1.0, -0.2, -0.25, 0.1), 0.5)
# The fixed probit model: intercept, then coefficients on the four features.
FIXED_PROBIT = ProbitModel(0.3, (-0.8, -0.15, -0.2, 0.05))
# Two-feature and three-feature SVMs drawn as boundaries (optima of small point sets).
BOUNDARY_SVM_2D = SvmModel((8 / 41, -10 / 41), -15 / 41)
BOUNDARY_SVM_3D = SvmModel((8 / 109, -16 / 109, 15 / 109), -55 / 109)
# Unlabelled probe points stacked with the notes for plotting.
PROBE_POINTS = ((0.0, 8.0), (5.0, -5.0))
FORMULA = "label ~ variance + skewness + kurtosis + entropy"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "banknote_measures").select(*COLUMNS)


def checked_rows(raw: DataFrame) -> tuple[DataFrame, list]:
    """One row per note, and the checks that send a row to quarantine."""
    return dedupe(raw, KEY), [("missing value", any_null([*FEATURES, LABEL]))]


def clean_and_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per note; rows with a missing value go to quarantine with a reason."""
    return split_quarantine(*checked_rows(raw))


def clean_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean notes; the null filter reaches the parquet scan before the dedup."""
    raw = _raw(spark, data_dir).where(~any_null([*FEATURES, LABEL]))
    return dedupe(raw, KEY)


def banknote_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean notes table and its quarantine; return the clean table.

    Rerunning on the same input writes the same rows.
    """
    out = out_dir or work_dir(spark, "banknote_ingest")
    rows, checks = checked_rows(_raw(spark, data_dir))
    return write_clean_and_quarantine(rows, checks, out, COLUMNS)


def banknote_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share (3 digits, ties to even) of genuine and forged notes."""
    return class_balance(clean_notes(spark, data_dir), LABEL, classes=(0, 1))


def banknote_feature_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot extent per feature: minimum − 10 and maximum + 10."""
    return feature_extent(clean_notes(spark, data_dir), FEATURES, pad=10.0)


def banknote_formula_features(spark: SparkSession, data_dir: str, formula: str = FORMULA) -> DataFrame:
    """Response and predictor vector from an additive formula (validated first)."""
    return formula_features(clean_notes(spark, data_dir), formula, key=KEY)


def banknote_split_80_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded (123), shuffled 80/20 split of clean notes by key."""
    split = split_train_test(materialize(clean_notes(spark, data_dir).select(KEY)), KEY, 0.8, seed=123)
    return split.select(KEY, "split")


def banknote_split_70_20_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded (123), shuffled 70/20/10 split of clean notes by key."""
    split = split_train_val_test(materialize(clean_notes(spark, data_dir).select(KEY)), KEY, seed=123)
    return split.select(KEY, "split")


def _svm_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    notes = clean_notes(spark, data_dir).withColumn("pm_label", pm_one_label(LABEL))
    return svm_predict(notes, FEATURES, FIXED_SVM)


def banknote_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, ±1 class and true ±1 label of every note under the fixed SVM."""
    return _svm_scored(spark, data_dir).select(KEY, "score", "prediction", F.col("pm_label").alias("label"))


def banknote_svm_objective(spark: SparkSession, data_dir: str, lam: float = 0.01) -> DataFrame:
    """Mean hinge loss, penalty and objective of the fixed SVM over clean notes."""
    notes = clean_notes(spark, data_dir).withColumn("pm_label", pm_one_label(LABEL))
    return svm_objective(notes, FEATURES, "pm_label", FIXED_SVM, lam)


def banknote_svm_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean notes whose fixed-SVM class equals the ±1 label."""
    return accuracy(_svm_scored(spark, data_dir), "prediction", "pm_label")


def banknote_svm_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misses per class of the fixed SVM as rounded shares of all notes."""
    scored = _svm_scored(spark, data_dir).withColumn("sign_class", F.signum("score").cast("int"))
    return miss_report(scored, "sign_class", "pm_label")


def banknote_svm_margin_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where clean notes fall against the fixed SVM's margin, per true ±1 label.

    ``outside``: ``y·score ≥ 1`` (no hinge loss); ``inside``: ``0 < y·score < 1``
    (right side, inside the margin); ``wrong``: ``y·score ≤ 0``.  The rows
    with loss are the ones that shape a fitted SVM.
    """
    scored = _svm_scored(spark, data_dir)
    m = F.col("pm_label") * F.col("score")
    zone = F.when(m >= 1, F.lit("outside")).when(m > 0, F.lit("inside")).otherwise(F.lit("wrong"))
    return (scored.groupBy(F.col("pm_label").alias("label"), zone.alias("zone"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.greatest(F.lit(0.0), F.lit(1.0) - m)).alias("mean_hinge")))


def banknote_svm_fit(spark: SparkSession, data_dir: str, lam: float = 0.01) -> DataFrame:
    """Fit a soft-margin SVM on all clean notes; weights, offset and objective."""
    notes = materialize(clean_notes(spark, data_dir).withColumn("pm_label", pm_one_label(LABEL)))
    model = svm_fit(notes, FEATURES, "pm_label", lam=lam)
    obj = svm_objective(notes, FEATURES, "pm_label", model, lam)
    return obj.select(*[F.lit(w).alias(f"w{i + 1}") for i, w in enumerate(model.w)],
                      F.lit(model.b).alias("b"), "objective")


def banknote_svm_boundary_2d(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Decision and margin lines of the fixed two-feature SVM over the padded variance extent."""
    notes = clean_notes(spark, data_dir)
    ext = notes.agg((F.min("variance") - 10.0).alias("lo"), (F.max("variance") + 10.0).alias("hi"))
    return svm_boundary_2d(ext, BOUNDARY_SVM_2D, points)


def banknote_svm_boundary_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision and margin planes of the fixed three-feature SVM at every note's (variance, skewness)."""
    pts = clean_notes(spark, data_dir).select(KEY, F.col("variance").alias("x1"), F.col("skewness").alias("x2"))
    return svm_boundary_3d(pts, BOUNDARY_SVM_3D).select(KEY, "level", "x1", "x2", "x3")


def banknote_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean note as a labelled training point, then the unlabelled probes."""
    notes = clean_notes(spark, data_dir).select(
        F.col("variance").alias("x1"), F.col("skewness").alias("x2"),
        pm_one_label(LABEL).alias("label"), F.lit("train").alias("kind"))
    probes = spark.createDataFrame([(x1, x2, None, "probe") for x1, x2 in PROBE_POINTS],
                                   "x1 double, x2 double, label int, kind string")
    return stack_rows(notes, probes)


def banknote_probit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised probit with intercept on all clean notes; coefficients and log-likelihood."""
    notes = materialize(clean_notes(spark, data_dir))
    m = probit_fit(notes, FEATURES, LABEL)
    return spark.createDataFrame(
        [(m.intercept, *m.coefficients, m.loglik)],
        "intercept double, c1 double, c2 double, c3 double, c4 double, loglik double")


def banknote_probit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of forgery and 0/1 class under the fixed probit model."""
    scored = probit_predict(clean_notes(spark, data_dir), FEATURES, FIXED_PROBIT)
    return scored.select(KEY, "probability", "prediction", LABEL)


def banknote_tree_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy tree fitted on the 80% training split; class of every test note."""
    split = materialize(split_train_test(materialize(clean_notes(spark, data_dir)), KEY, 0.8, seed=123))
    model = tree_fit(split.where(F.col("split") == "train"), FEATURES, LABEL)
    return tree_predict(split.where(F.col("split") == "test"), FEATURES, model).select(KEY, "prediction", LABEL)


def banknote_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVM, probit and tree on one 80/20 split: test misses and accuracy."""
    return holdout_evaluation(materialize(clean_notes(spark, data_dir)), KEY, FEATURES, LABEL)


def banknote_model_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three models on a 70/20/10 split; the validation winner is tested once."""
    return model_competition(materialize(clean_notes(spark, data_dir)), KEY, FEATURES, LABEL)


def banknote_csv_load(spark: SparkSession, path: str) -> DataFrame:
    """Headerless banknote CSV with the standard names and inferred types."""
    return scan_csv_named(spark, path, [*FEATURES, LABEL])


def banknote_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test accuracy of three classifiers as the training set grows, beside Hoeffding's bound."""
    return learning_curve(clean_notes(spark, data_dir), KEY, FEATURES, LABEL)


PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)


def banknote_penalty_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The SVM's penalty chosen by five-fold cross-validation; the final model is written to ``out_dir/model``."""
    found, penalty, model = penalty_search(clean_notes(spark, data_dir), F.col(KEY) % 5, FEATURES, LABEL, PENALTIES)
    final = spark.createDataFrame([(penalty, list(model.w), model.b)], "penalty double, w array<double>, b double")
    final.write.parquet(f"{out_dir or work_dir(spark, 'banknote_penalty')}/model")
    return found.withColumnRenamed("n_rows", "n_notes")
