"""Model evaluation jobs shared by the classification datasets.

* ``holdout_evaluation``: one persisted 80/20 split, three models fitted on
  the training part, test accuracy and misses per model.
* ``model_competition``: one persisted 70/20/10 split; the model with the
  best validation accuracy (ties to the alphabetically first name) is tested
  once on the held-back part.
* ``svm_feature_ablation``: SVM test accuracy for two feature sets on one
  shared split, and the gain of the larger set; ``time_feature_ablation``
  compares a feature set with and without the parts of a timestamp.
* ``leave_group_out_evaluation``: models trained on all groups but one and
  tested on that one, for every group.
* ``walk_forward_evaluation``: models trained on everything before a period and
  tested on that period, for every period but the first.
* ``learning_curve``: training and test accuracy on growing training sets.
* ``penalty_search``: the SVM's penalty chosen by cross-validation.
* ``new_rows_evaluation``: models tested on the rows of a second table that the
  training table does not hold.

Every split is written to checkpoint storage before the fits so that all
models see identical rows, and a lost executor re-reads the split instead of
re-deriving it.

The models of one job are fitted concurrently from separate driver threads,
as MLlib's ``CrossValidator`` does with ``parallelism``.  Each fit is a chain
of small jobs (one aggregate per iteration or tree level) whose tasks leave
most executor slots idle between passes; running the chains side by side
fills those slots.  Each fit still reads the same persisted split, so the
results do not depend on the order in which the jobs run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statspark.functions.scalar import hoeffding_bound
from statspark.models.moments import Persisted
from statspark.models.probit import probit_fit, probit_predict
from statspark.models.svm import SvmModel, svm_fit, svm_fit_leaving_out
from statspark.models.tree import tree_fit, tree_predict
from statspark.operators.split import cut_points, keyed_split, part_sizes, split_hash
from statspark.session import materialize, ship_package

MODELS = ("probit", "svm", "tree")
# Fits that run side by side.
MOST_AT_ONCE = 6

_T = TypeVar("_T")
_R = TypeVar("_R")


def run_concurrently(fn: Callable[[_T], _R], items: Iterable[_T]) -> list[_R]:
    """``[fn(x) for x in items]`` with one driver thread per item, results in input order."""
    todo = list(items)
    if len(todo) <= 1:
        return [fn(x) for x in todo]
    with ThreadPoolExecutor(max_workers=min(len(todo), MOST_AT_ONCE)) as pool:
        return list(pool.map(fn, todo))

# A scorer adds "__class" (the ±1 class, 0 when an SVM score is exactly zero)
Scorer = Callable[[DataFrame], DataFrame]


def with_signs(df: DataFrame, label: str) -> DataFrame:
    """Add ``__pm``, the ±1 form of a 0/1 label."""
    return df.withColumn("__pm", (F.col(label) * 2 - 1).cast("int"))


def svm_scorer(model: SvmModel, features: Sequence[str]) -> Scorer:
    """The sign of the score: a zero score is a miss for either class."""
    return lambda df: df.withColumn("__class", F.signum(model.score(features)).cast("int"))


def fit_model(name: str, train: DataFrame, features: Sequence[str], label: str,
              lam: float = 0.01) -> Scorer:
    """Fit one of ``svm``, ``probit``, ``tree`` on 0/1 ``label``; return its scorer."""
    if name == "svm":
        return svm_scorer(svm_fit(with_signs(train, label), features, "__pm", lam=lam), features)
    if name == "probit":
        model = probit_fit(train, features, label)

        def score_probit(df: DataFrame) -> DataFrame:
            scored = probit_predict(df, features, model, probability="__prob", prediction="__p01")
            return scored.withColumn("__class", (F.col("__p01") * 2 - 1).cast("int")).drop("__prob", "__p01")
        return score_probit
    if name == "tree":
        model = tree_fit(train, features, label)

        def score_tree(df: DataFrame) -> DataFrame:
            scored = tree_predict(df, features, model, prediction="__p01")
            return scored.withColumn("__class", (F.col("__p01") * 2 - 1).cast("int")).drop("__p01")
        return score_tree
    raise ValueError(f"unknown model {name!r}")


def score_report(scored: DataFrame, label: str) -> DataFrame:
    """``n``, exact ``miss_neg``/``miss_pos`` shares of all rows and ``accuracy``."""
    y = F.col(label) * 2 - 1
    c = F.col("__class")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if((y == -1) & (c != -1)) / F.count(F.lit(1))).alias("miss_neg"),
        (F.count_if((y == 1) & (c != 1)) / F.count(F.lit(1))).alias("miss_pos"),
        F.avg((c == y).cast("double")).alias("accuracy"),
    )


def holdout_evaluation(clean: DataFrame, key: str, features: Sequence[str], label: str,
                       models: Sequence[str] = MODELS, train: float = 0.8, seed: int = 123,
                       lam: float = 0.01) -> DataFrame:
    """Per model: ``n_train, n_test, miss_neg, miss_pos, accuracy`` on the test part."""
    split = materialize(keyed_split(clean.select(key, *features, label), key, (train, 1.0 - train),
                                    ("train", "test"), seed=seed))
    tr = split.where(F.col("split") == "train")
    te = split.where(F.col("split") == "test")
    n_train = tr.count()
    ship_package(clean.sparkSession)

    def evaluate(name: str) -> tuple:
        scorer = fit_model(name, tr, features, label, lam)
        r = score_report(scorer(te), label).collect()[0]
        return (name, n_train, r["n"], r["miss_neg"], r["miss_pos"], r["accuracy"])

    rows = run_concurrently(evaluate, sorted(models))
    schema = T.StructType([
        T.StructField("model", T.StringType()), T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()), T.StructField("miss_neg", T.DoubleType()),
        T.StructField("miss_pos", T.DoubleType()), T.StructField("accuracy", T.DoubleType()),
    ])
    return clean.sparkSession.createDataFrame(rows, schema)


def model_competition(clean: DataFrame, key: str, features: Sequence[str], label: str,
                      models: Sequence[str] = MODELS, fractions: Sequence[float] = (0.7, 0.2, 0.1),
                      seed: int = 123, lam: float = 0.01) -> DataFrame:
    """Fit on train, rank on validation, test only the winner.

    Output per model: ``n_train, n_val, n_test, val_accuracy, winner,
    test_accuracy`` (null except for the winner).
    """
    split = materialize(keyed_split(clean.select(key, *features, label), key, fractions,
                                    ("train", "val", "test"), seed=seed))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    tr = split.where(F.col("split") == "train")
    va = split.where(F.col("split") == "val")
    te = split.where(F.col("split") == "test")
    ship_package(clean.sparkSession)

    def validate(name: str) -> tuple[Scorer, float | None]:
        scorer = fit_model(name, tr, features, label, lam)
        return scorer, score_report(scorer(va), label).collect()[0]["accuracy"]

    fitted = dict(zip(sorted(models), run_concurrently(validate, sorted(models))))
    scorers = {m: f[0] for m, f in fitted.items()}
    val_acc = {m: f[1] for m, f in fitted.items()}
    best = sorted(val_acc, key=lambda m: (-(val_acc[m] if val_acc[m] is not None else -1.0), m))[0]
    test_acc = score_report(scorers[best](te), label).collect()[0]["accuracy"]
    rows = [(m, counts.get("train", 0), counts.get("val", 0), counts.get("test", 0), val_acc[m],
             m == best, test_acc if m == best else None) for m in sorted(models)]
    schema = T.StructType([
        T.StructField("model", T.StringType()), T.StructField("n_train", T.LongType()),
        T.StructField("n_val", T.LongType()), T.StructField("n_test", T.LongType()),
        T.StructField("val_accuracy", T.DoubleType()), T.StructField("winner", T.BooleanType()),
        T.StructField("test_accuracy", T.DoubleType()),
    ])
    return clean.sparkSession.createDataFrame(rows, schema)


def svm_feature_ablation(data: DataFrame, key: str, variants: dict[str, Sequence[str]], label: str,
                         base: str, train: float = 0.8, seed: int = 123, lam: float = 0.01) -> DataFrame:
    """SVM test accuracy per feature set on one shared split, and the gain over ``base``.

    Output per variant: ``n_features, n_test, accuracy, gain`` where gain is
    the other variant's accuracy minus the base accuracy (the same on both rows).
    """
    cols = sorted({c for fs in variants.values() for c in fs})
    split = materialize(keyed_split(data.select(key, *cols, label), key, (train, 1.0 - train),
                                    ("train", "test"), seed=seed))
    tr = split.where(F.col("split") == "train")
    te = split.where(F.col("split") == "test")
    ship_package(data.sparkSession)

    def evaluate(name: str):
        scorer = fit_model("svm", tr, variants[name], label, lam)
        return score_report(scorer(te), label).collect()[0]

    reports = dict(zip(variants, run_concurrently(evaluate, list(variants))))
    acc = {name: r["accuracy"] for name, r in reports.items()}
    n_test = {name: r["n"] for name, r in reports.items()}
    others = [v for v in variants if v != base]
    gain = acc[others[0]] - acc[base] if others else 0.0
    rows = [(name, len(fs), n_test[name], acc[name], gain) for name, fs in variants.items()]
    schema = T.StructType([
        T.StructField("variant", T.StringType()), T.StructField("n_features", T.IntegerType()),
        T.StructField("n_test", T.LongType()), T.StructField("accuracy", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
    ])
    return data.sparkSession.createDataFrame(rows, schema)


def time_feature_ablation(df: DataFrame, key: str, ts: str, features: Sequence[str], label: str,
                          train: float = 0.8, seed: int = 123, lam: float = 0.01) -> DataFrame:
    """SVM test accuracy with and without the day, hour, minute and second of ``ts``.

    Both variants use one shared split; see ``svm_feature_ablation`` for the output.
    """
    from statspark.functions.scalar import time_parts
    parts = ("day", "hour", "minute", "second")
    data = materialize(time_parts(df, ts).select(key, *features, *parts, label))
    return svm_feature_ablation(data, key, {"base": list(features), "timed": [*features, *parts]},
                                label, base="base", train=train, seed=seed, lam=lam)


def leave_group_out_evaluation(clean: DataFrame, group: str, features: Sequence[str], label: str,
                               models: Sequence[str] = MODELS, lam: float = 0.01) -> DataFrame:
    """Per group and model: ``n_train, n_test, miss_neg, miss_pos, accuracy`` on that group, trained on all others.

    The SVMs of all groups are fitted in the same passes over the rows; the
    other models side by side over rows kept in memory.  ``group`` holds whole
    numbers, and each group needs others to train on.
    """
    spark = clean.sparkSession
    ship_package(spark)
    rows = materialize(clean.select(group, *features, label))
    with Persisted(rows) as data:
        sizes = {r[0]: r["count"] for r in data.groupBy(group).count().collect()}
        svms = svm_fit_leaving_out(with_signs(data, label), features, "__pm", group, lam) if "svm" in models else {}

        def evaluate(case: tuple[int, str]) -> tuple:
            own, name = case
            scorer = (svm_scorer(svms[own], features) if name == "svm"
                      else fit_model(name, data.where(F.col(group) != own), features, label, lam))
            r = score_report(scorer(data.where(F.col(group) == own)), label).first()
            return own, name, sum(sizes.values()) - r["n"], r["n"], r["miss_neg"], r["miss_pos"], r["accuracy"]

        found = run_concurrently(evaluate, [(g, m) for g in sorted(sizes) for m in sorted(models)])
    kind = clean.schema[group].dataType.simpleString()
    return spark.createDataFrame(found, f"{group} {kind}, model string, n_train long, n_test long, miss_neg double, "
                                        f"miss_pos double, accuracy double")


def walk_forward_evaluation(clean: DataFrame, period: str, features: Sequence[str], label: str,
                            models: Sequence[str] = MODELS, lam: float = 0.01) -> DataFrame:
    """Per period and model: accuracy on the rows of that period after training on all earlier ones.

    The earliest period is only trained on.  Training rows of a single class
    give a null accuracy.  ``period`` is an ordered column without nulls.
    """
    spark = clean.sparkSession
    ship_package(spark)
    with Persisted(materialize(clean.select(period, *features, label))) as data:
        sizes = data.groupBy(period).agg(F.count(F.lit(1)).alias("n"), F.collect_set(label).alias("classes")).collect()
        n_train, classes, cases = 0, set(), []
        for r in sorted(sizes, key=lambda r: r[period]):
            cases += [(r[period], m, n_train, r["n"], len(classes) > 1) for m in sorted(models) if n_train]
            n_train, classes = n_train + r["n"], classes | set(r["classes"])

        def evaluate(case: tuple) -> tuple:
            at, name, n_train, n_test, both_classes = case
            if not both_classes:
                return at, name, n_train, n_test, None
            scorer = fit_model(name, data.where(F.col(period) < F.lit(at)), features, label, lam)
            return at, name, n_train, n_test, score_report(scorer(data.where(F.col(period) == F.lit(at))), label).first()["accuracy"]

        found = run_concurrently(evaluate, cases)
    kind = clean.schema[period].dataType.simpleString()
    return spark.createDataFrame(found, f"{period} {kind}, model string, n_train long, n_test long, accuracy double")


def nested_samples(df: DataFrame, key: str, shares: Sequence[float], seed: int = 123, out: str = "sample") -> DataFrame:
    """Add ``out``: the number (from 0) of the first of ``shares`` whose sample holds the row, null if none does.

    All samples are cut from one seeded ranking, so each holds the smaller
    ones; the sample of share ``s`` has exactly ``rint(s·n)`` rows.  ``shares``
    ascend.
    """
    order = "__order"
    ranked = df.withColumn(order, split_hash(key, seed))
    with Persisted(ranked.select(order, F.col(key).cast("long").alias(key))) as narrow:
        n = narrow.count()
        cuts = cut_points(narrow, order, key, [part_sizes(n, (s, 1 - s))[0] for s in shares]) if n else []
    sample = F.lit(None).cast("int")
    for i, cut in reversed(list(enumerate(cuts))):
        sample = F.when(cut.below_or_at(F.col(order), F.col(key).cast("long")), F.lit(i)).otherwise(sample)
    return ranked.withColumn(out, sample).drop(order)


def learning_curve(clean: DataFrame, key: str, features: Sequence[str], label: str,
                   shares: Sequence[float] = (0.125, 0.25, 0.5, 1.0), models: Sequence[str] = MODELS,
                   train: float = 0.8, seed: int = 123, lam: float = 0.01) -> DataFrame:
    """Per share and model: accuracy on the training rows fitted and on the whole test part, beside Hoeffding's bound.

    The bound is the chance that the two accuracies lie so far apart if the
    model generalises.  A training set without both classes gives nulls.
    """
    spark = clean.sparkSession
    ship_package(spark)
    split = keyed_split(clean.select(key, *features, label), key, (train, 1.0 - train), ("train", "test"), seed=seed)
    split = materialize(split)
    with Persisted(nested_samples(split.where("split = 'train'"), key, shares, seed + 1)) as rows, \
            Persisted(split.where("split = 'test'")) as test:
        n_test = test.count()

        def evaluate(case: tuple[int, str]) -> tuple:
            i, name = case
            own = rows.where(F.col("sample") <= i)
            n, classes = own.agg(F.count(F.lit(1)), F.count_distinct(label)).first()
            if classes < 2:
                return float(shares[i]), name, n, n_test, None, None
            scorer = fit_model(name, own, features, label, lam)
            return (float(shares[i]), name, n, n_test, score_report(scorer(own), label).first()["accuracy"],
                    score_report(scorer(test), label).first()["accuracy"])

        found = run_concurrently(evaluate, [(i, m) for i in range(len(shares)) for m in sorted(models)])
    curve = spark.createDataFrame(found, "share double, model string, n_train long, n_test long, train_accuracy double, "
                                         "test_accuracy double")
    return curve.withColumn("bound", hoeffding_bound(F.col("train_accuracy") - F.col("test_accuracy"), F.col("n_train")))


def new_rows_evaluation(train: DataFrame, test: DataFrame, features: Sequence[str], label: str,
                        models: Sequence[str] = MODELS, lam: float = 0.01) -> DataFrame:
    """Per model: accuracy on the rows of ``test`` that equal no row of ``train`` in any column, and how many those are.

    Rows that both tables hold would flatter a model.  They are found by an
    equality join on all columns (null equals null) against the distinct
    training rows, so a row that a file repeats is matched once.
    """
    spark = train.sparkSession
    ship_package(spark)
    train, test = materialize(train), materialize(test)
    known = train.dropDuplicates().alias("k")
    same = F.lit(True)
    for c in train.columns:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"k.{c}"))
    with Persisted(train) as rows, Persisted(test.alias("t").join(known, same, "left_anti")) as new:
        n_train, n_file, n_test = rows.count(), test.count(), new.count()

        def evaluate(name: str) -> tuple:
            scorer = fit_model(name, rows, features, label, lam)
            return name, n_train, n_file, n_file - n_test, n_test, score_report(scorer(new), label).first()["accuracy"]

        found = run_concurrently(evaluate, sorted(models))
    return spark.createDataFrame(found, "model string, n_train long, n_file long, n_shared long, n_test long, accuracy double")


def penalty_search(clean: DataFrame, fold: Column, features: Sequence[str], label: str,
                   penalties: Sequence[float]) -> tuple[DataFrame, float, SvmModel]:
    """Cross-validate the SVM for each penalty; return the table, the chosen penalty and its model of all rows.

    Every row is scored by the model that has not seen its ``fold`` (a whole
    number).  Table: ``penalty, n_rows, cv_hinge, cv_accuracy, chosen``; the
    smallest mean hinge loss is chosen, ties to the larger penalty.  The models
    of one penalty are fitted in the same passes, and one pass scores all.
    """
    ship_package(clean.sparkSession)
    rows = materialize(with_signs(clean.select(fold.cast("int").alias("__fold"), *features, label), label))
    with Persisted(rows) as data:
        models = run_concurrently(lambda lam: svm_fit_leaving_out(data, features, "__pm", "__fold", lam), penalties)
        sums = [F.count(F.lit(1)).alias("n")]
        for i, by_fold in enumerate(models):
            score = F.coalesce(*[F.when(F.col("__fold") == f, m.score(features)) for f, m in by_fold.items()])
            margin = F.col("__pm") * score
            # a score of exactly zero stands for the positive class
            right = (score >= 0) == (F.col("__pm") > 0)
            sums += [F.avg(F.greatest(F.lit(0.0), 1 - margin)).alias(f"h{i}"), F.avg(right.cast("double")).alias(f"a{i}")]
        r = data.agg(*sums).first()
        best = min(range(len(penalties)), key=lambda i: (r[f"h{i}"], -penalties[i]))
        final = svm_fit(data, features, "__pm", penalties[best])
    table = clean.sparkSession.createDataFrame(
        [(float(p), r["n"], r[f"h{i}"], r[f"a{i}"], i == best) for i, p in enumerate(penalties)],
        "penalty double, n_rows long, cv_hinge double, cv_accuracy double, chosen boolean")
    return table, float(penalties[best]), final
