"""CSV readers.

``scan_csv_named`` reads headerless files with names supplied by the caller.
``scan_csv_header`` reads files with a header line, names a blank leading
header field ``Column1`` (the convention for an unnamed row-number column),
and refuses files whose header and data lines have different field counts
instead of silently shifting columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv_named(spark: SparkSession, path: str, names: Sequence[str],
                   schema: T.StructType | str | None = None,
                   sampling_ratio: float = 1.0) -> DataFrame:
    """Read headerless CSV, naming the columns ``names``.

    Without ``schema`` the column types are inferred (integers stay integers,
    decimals become doubles); pass ``sampling_ratio`` below 1 to infer from a
    sample on very large inputs, or pass ``schema`` to skip inference.
    """
    reader = spark.read.option("header", "false").option("mode", "FAILFAST")
    if schema is None:
        df = reader.option("inferSchema", "true").option("samplingRatio", sampling_ratio).csv(path)
    else:
        df = reader.schema(schema).csv(path)
    if len(df.columns) != len(names):
        raise ValueError(f"{len(names)} names supplied for {len(df.columns)} CSV fields")
    return df.toDF(*names)


def scan_csv_header(spark: SparkSession, path: str,
                    schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files that start with a header line.

    A blank first header field becomes ``Column1``.  Every file must have the
    same header, and as many fields in each line as in the header: a file with
    a short or reordered header makes the read fail, whichever columns are
    selected, so columns never shift.  With ``schema`` the columns are cast to
    it by position, otherwise types are inferred.
    """
    inferred = (spark.read.option("header", "true").option("inferSchema", str(schema is None).lower())
                .option("mode", "FAILFAST").option("columnPruning", "false").csv(path)).schema.fields
    blank = bool(inferred) and (inferred[0].name == "_c0" or not inferred[0].name.strip())
    names = ["Column1" if i == 0 and blank else f.name for i, f in enumerate(inferred)]
    # Spark compares these names with the header of each file
    header = T.StructType([T.StructField("" if i == 0 and blank else f.name, T.StringType())
                           for i, f in enumerate(inferred)])
    df = (spark.read.option("header", "true").option("mode", "FAILFAST").option("enforceSchema", "false")
          .option("columnPruning", "false").schema(header).csv(path)).toDF(*names)
    if schema is None:
        target = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, inferred)])
    else:
        target = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        if len(target.fields) != len(names):
            raise ValueError(f"schema has {len(target.fields)} fields, the header has {len(names)}")
    return df.select(*[F.col(f"`{n}`").cast(f.dataType).alias(f.name) for n, f in zip(names, target.fields)])
