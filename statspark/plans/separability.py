"""Whether a plane can tell the classes of notes, and of room readings, apart without any error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statspark.models.separability import separate
from statspark.operators.cleaning import any_null, dedupe
from statspark.operators.prepare import pm_one_label
from statspark.plans import banknote, occupancy
from statspark.sources.tables import read_table


def linear_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset a separating plane, or the ids of a few rows that no plane separates.

    A linear model's errors on a separable dataset are the fit's fault; on any
    other, some are bound to remain.  Readings count whatever their date.
    """
    found = []
    for name, table, key, features, label in (
            ("banknotes", "banknote_measures", banknote.KEY, banknote.FEATURES, banknote.LABEL),
            ("occupancy", "occupancy_readings", occupancy.KEY, occupancy.SENSORS, occupancy.LABEL)):
        raw = read_table(spark, data_dir, table).select(key, *features, label)
        clean = dedupe(raw.where(~any_null([*features, label])), key).withColumn("sign", pm_one_label(label))
        s = separate(clean, key, features, "sign")
        found.append((name, s.n_rows, s.witness is None, s.weights, s.offset, s.witness))
    return spark.createDataFrame(found, "dataset string, n_rows long, separable boolean, weights array<double>, "
                                        "offset double, witness array<long>")
