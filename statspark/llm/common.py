"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statspark.functions.batches import parts_of
from statspark.session import checkpoint_root

__all__ = ["batches_of", "new_path", "parts_of", "text_bytes", "text_key", "tokenize", "write_table"]


def new_path(spark: SparkSession, name: str) -> str:
    """The path of a new table in the shared folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/statspark/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return a reader of it.

    Cuts the lineage like a checkpoint, but columnar, so later steps read only
    the columns they need.  The table stays until the folder is cleaned up.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """While this lasts, queries of the session hand Python at most ``rows`` rows at a time.

    Every batch is held by the executor and by its Python worker, once for each
    core.  A smaller limit of the session stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if 0 < int(before) <= rows:
        yield
        return
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def text_key(text: Column) -> Column:
    """A 128-bit digest that names a text: equal texts have equal keys, null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, one after the other, and the number of words of each.

    Words are lower-cased and separated by white space; a null has none.
    """
    # untrimmed, Arrow now and then finds a word in white space at the end of the last text
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    words = pc.dictionary_encode(lists.flatten())
    filled = words.dictionary
    hashes = pd.util.hash_array(np.asarray(filled.to_pylist(), object)) if len(filled) else np.zeros(0, np.uint64)
    ids = np.asarray(words.indices)
    # a text without words leaves an empty one
    real = np.asarray(pc.not_equal(filled, ""))[ids] if len(filled) else np.zeros(0, bool)
    owner = np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))
    return hashes[ids[real]], np.bincount(owner[real], minlength=len(lists))
