"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("banknote_measures", "occupancy_readings", "face_images", "trial_runs", "coin_trials")


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, int):
        return float(v) if False else v
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return _norm(float(v), digits)
    except ImportError:
        pass
    return v


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _key(v):
    if isinstance(v, float):
        return (0, round(v, 6))
    if isinstance(v, tuple):
        return (1, tuple(_key(x) for x in v))
    return (2, repr(v))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, tol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, doubles equal within ``tol``."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(_norm(v, 17) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v, 17) for v in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the statement"
    got.sort(key=lambda r: tuple(_key(v) for v in r))
    want.sort(key=lambda r: tuple(_key(v) for v in r))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} differing rows, first: {str(bad[0])[:600]}"
