"""Probit regression: ``P(y = 1) = Φ(intercept + c·x)``.

Fitting uses MLlib's ``GeneralizedLinearRegression`` (binomial family,
probit link, no penalty), solved by iteratively reweighted least squares
with one distributed aggregate per iteration.  Scoring with a fixed model
uses the JVM-side normal distribution function.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statspark.functions.scalar import binarize, linear_score, normal_cdf
from statspark.models.moments import Persisted


@dataclass(frozen=True)
class ProbitModel:
    intercept: float
    coefficients: tuple[float, ...]
    loglik: float | None = None
    iterations: int | None = None
    converged: bool | None = None


def probit_predict(df: DataFrame, features: Sequence[str], model: ProbitModel,
                   probability: str = "probability", prediction: str = "prediction",
                   threshold: float = 0.5) -> DataFrame:
    """Add the probability and a 0/1 class (probability ≥ threshold gives 1)."""
    eta = linear_score(features, model.coefficients, -model.intercept)
    out = df.withColumn(probability, normal_cdf(eta))
    return out.withColumn(prediction, binarize(probability, threshold, inclusive=True))


def log_likelihood(df: DataFrame, probability: str, label: str) -> float:
    """Bernoulli log-likelihood of 0/1 ``label`` under ``probability``."""
    p, y = F.col(probability), F.col(label).cast("double")
    tiny = F.lit(1e-300)
    ll = y * F.log(F.greatest(p, tiny)) + (F.lit(1.0) - y) * F.log(F.greatest(F.lit(1.0) - p, tiny))
    return float(df.agg(F.sum(ll)).collect()[0][0])


def probit_fit(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 100,
               tol: float = 1e-6) -> ProbitModel:
    """Maximum-likelihood probit with intercept on unscaled features.

    Rows with a null feature or a label other than 0/1 are rejected.  Each
    feature is divided by its largest absolute value before the fit and the
    coefficients are scaled back afterwards: the model and its likelihood
    are unchanged, but MLlib's convergence test (no coefficient moves by
    more than ``tol``) then means the same for a feature measured in lux as
    for one measured in kg/kg.  ``converged`` is true when IRLS met that test
    before ``max_iter`` (separable data never does).
    """
    cond = F.lit(False)
    for c in [*features, label]:
        cond = cond | F.col(c).isNull()
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(cond).alias("bad"),
                   F.count_if(~F.col(label).isin(0, 1)).alias("other"),
                   *[F.max(F.abs(F.col(c).cast("double"))).alias(f"s{i}") for i, c in enumerate(features)]).first()
    if stats["bad"]:
        raise ValueError("probit fit input has null values")
    if stats["other"]:
        raise ValueError(f"probit labels in {label!r} must be 0 or 1")
    scale = [float(stats[f"s{i}"]) if stats[f"s{i}"] else 1.0 for i in range(len(features))]
    data = df.select(array_to_vector(F.array(*[F.col(c).cast("double") / F.lit(s) for c, s in zip(features, scale)])).alias("__x"),
                     F.col(label).cast("double").alias("__y"))
    glm = GeneralizedLinearRegression(family="binomial", link="probit", featuresCol="__x", labelCol="__y",
                                      fitIntercept=True, regParam=0.0, maxIter=max_iter, tol=tol,
                                      predictionCol="__p")
    with Persisted(data) as cached:
        fitted = glm.fit(cached)
        iters = int(fitted.summary.numIterations)
        ll = log_likelihood(fitted.transform(cached), "__p", "__y")
    coefs = tuple(float(v) / s for v, s in zip(fitted.coefficients.toArray(), scale))
    return ProbitModel(float(fitted.intercept), coefs, ll, iters, iters < max_iter)
