"""Column preparation: drop, select, filter, recode, assemble, formulas."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All columns but ``cols``; naming a column that does not exist is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns {missing}")
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The named columns in the given order."""
    return df.select(*cols)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows matching ``predicate`` (a Column or a SQL expression)."""
    return df.where(predicate)


def recode_label(df: DataFrame, col: str, mapping: Mapping[int, int] | None = None,
                 out: str | None = None) -> DataFrame:
    """Map label values (by default 0 to −1), leaving other values alone."""
    mapping = {0: -1} if mapping is None else dict(mapping)
    c = F.col(col)
    expr = None
    for src, dst in mapping.items():
        expr = F.when(c == F.lit(src), F.lit(dst)) if expr is None else expr.when(c == F.lit(src), F.lit(dst))
    expr = c if expr is None else expr.otherwise(c)
    return df.withColumn(out or col, expr.cast(df.schema[col].dataType))


def pm_one_label(col: str = "label") -> Column:
    """±1 label from a 0/1 column (1 is +1, 0 is −1); other values give null."""
    c = F.col(col)
    return F.when(c == 1, F.lit(1)).when(c == 0, F.lit(-1)).cast("int")


def stack_rows(labelled: DataFrame, new: DataFrame) -> DataFrame:
    """Append ``new`` rows under ``labelled`` by column name, keeping repeats.

    Columns missing on one side are filled with nulls (probe points carry no
    label).  A plain union: no shuffle and no distinct.
    """
    return labelled.unionByName(new, allowMissingColumns=True)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Gather ``cols`` into one ``array<double>`` column, in that order."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def expand_features(df: DataFrame, col: str, dim: int, prefix: str = "x") -> DataFrame:
    """Turn an array column into ``x1..xd`` columns; those beyond the array's end are null."""
    return df.withColumns({f"{prefix}{i + 1}": F.get(F.col(col), i) for i in range(dim)})


_TERM = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def parse_additive_formula(formula: str, columns: Sequence[str]) -> tuple[str, list[str]]:
    """Response and predictors of ``response ~ a + b + ...``.

    Only additive terms are accepted.  Names are case-sensitive, must exist
    in ``columns`` and the response may not appear among the predictors.
    """
    if formula.count("~") != 1:
        raise ValueError(f"formula needs exactly one '~': {formula!r}")
    lhs, rhs = (s.strip() for s in formula.split("~"))
    terms = [t.strip() for t in rhs.split("+")]
    for name in [lhs, *terms]:
        if not _TERM.match(name):
            raise ValueError(f"unsupported term {name!r} in formula {formula!r}")
    unknown = [n for n in [lhs, *terms] if n not in columns]
    if unknown:
        raise ValueError(f"formula names unknown columns {unknown}")
    if lhs in terms:
        raise ValueError(f"response {lhs!r} is also a predictor in {formula!r}")
    if len(set(terms)) != len(terms):
        raise ValueError(f"repeated predictor in {formula!r}")
    return lhs, terms


def formula_features(df: DataFrame, formula: str, key: str | Sequence[str] | None = None,
                     response: str = "response", features: str = "features") -> DataFrame:
    """Response and predictor vector from an additive formula.

    The formula is checked against the schema before any row is read.  The
    output keeps ``key`` and adds ``response`` (double) and ``features``
    (``array<double>`` in formula order).
    """
    lhs, terms = parse_additive_formula(formula, df.columns)
    keys = [] if key is None else ([key] if isinstance(key, str) else list(key))
    return df.select(
        *keys,
        F.col(lhs).cast("double").alias(response),
        F.array(*[F.col(t).cast("double") for t in terms]).alias(features),
    )
