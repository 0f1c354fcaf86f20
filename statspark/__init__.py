"""statspark: statistical modelling jobs on Spark DataFrames.

The library prepares and reproducibly splits labelled tables, trains and
compares binary classifiers (linear SVM, probit regression, decision trees),
learns low-rank bases from image vectors to project and reconstruct new
samples, and audits recorded coin trials for selection bias against
Hoeffding's concentration bound.

Every public operator takes and returns DataFrames (or Columns); only
model-sized results such as coefficients or a basis ever reach the driver.
"""

__all__ = ["functions", "operators", "models", "plans", "sources", "streaming"]
