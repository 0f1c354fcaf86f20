"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask and pack.

``run`` applies the stages to ``documents.parquet`` of a folder that also holds
``labels`` and ``benchmark``.  Each stage takes everything its predecessor
kept, written as Parquet and read again, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statspark.llm import decontaminate, near_dedup, packing, pii, quality
from statspark.llm.common import text_bytes, text_key, write_table
from statspark.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs certified on ``labels``."""
    measured = quality.measure(docs, out="__quality")
    cutoffs = quality.calibrate(measured, read_table(spark, sf_dir, "labels"), quality="__quality")
    return quality.decide(measured, cutoffs, quality="__quality").where("kept").select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of copies and near copies."""
    found = near_dedup.classify(docs, out="__copies")
    return found.where(near_dedup.first_of_class("__copies")).select(docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of ``benchmark``; those that are mostly such passages go."""
    return decontaminate.remove_passages(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced by their kind."""
    return pii.mask(pii.find_personal_data(docs, out="__personal"), personal="__personal").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in sequences of fixed size."""
    rows = docs.select("doc_id", "source", text_key(F.col("text")).alias("copies"), text_bytes(F.col("text")).alias("bytes"))
    return packing.pack(rows, F.col("bytes") + 1, F.col("source"), F.col("copies")).select("doc_id", "source", "place.*")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_first_copies),
    ("benchmark passages", cut_benchmark),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from ``documents`` to packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
