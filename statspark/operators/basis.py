"""Low-rank bases of vectors: mean, SVD, projection and reconstruction.

Samples are rows holding an ``array<double>`` of width ``d`` (an image's
pixels).  The number of samples grows with the data; ``d`` is fixed by the
data's format, so anything of size ``d × d`` is a bounded, model-sized
object while anything of size ``n`` stays distributed.

* The mean is MLlib's ``Summarizer`` aggregate (one partial vector per task).
* The exact SVD uses a tall-and-skinny QR (TSQR): every task reduces its rows
  to an upper-triangular ``R`` of at most ``d × d`` with NumPy, the ``R``
  blocks are merged by QR in a tree of grouped tasks, and only the final
  ``R`` reaches the driver, whose SVD has the singular values and right
  singular vectors of the centred data.  Unlike the Gram matrix, ``R`` keeps
  the full precision of small singular values, so numerically zero
  components are recognised and dropped.
* Wide vectors with few samples (``d`` above the width bound, ``n`` within
  it) take the exact path on the transposed data: each row is cut into
  blocks of pixels, one shuffle gathers every sample's slice of a block, and
  each block (``B × n``) is reduced to an ``n × n`` factor ``R`` that merges
  by the same TSQR tree.  The SVD of that ``R`` gives σ and the per-sample
  factors; the components come from one more product per block.  Nothing
  larger than ``n × n`` or the basis itself reaches the driver.
* The approximate SVD is a randomised subspace iteration: each pass is one
  distributed product ``Xᵀ(X V)`` summed over tasks.
* Projection and reconstruction are matrix products per Arrow batch with the
  basis shipped once per executor as a broadcast variable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statspark.functions.batches import pieces
from statspark.session import materialize, ship_package

RCOND = 1e-9
MERGE_FAN_IN = 4
# Widest vectors for the exact basis: each task holds a width × width factor
# (4096 doubles squared is 134 MB).  Wider vectors take the transposed path
# when there are at most this many samples (its factor is samples × samples).
MAX_EXACT_WIDTH = 4096
# Pixels per block on the transposed path: a block holds block × samples numbers.
WIDE_BLOCK = 512


@dataclass
class Basis:
    """Training mean, singular values (descending) and unit components (rows)."""
    mean: np.ndarray
    sigma: np.ndarray
    components: np.ndarray
    n_samples: int

    @property
    def rank(self) -> int:
        return int(len(self.sigma))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``(component, sigma, vector)``, components numbered from 1.

        Built as an Arrow table, so the numbers move in batches whatever the
        session's Arrow settings are (a wide basis holds millions of numbers).
        """
        table = pa.table({"component": pa.array(range(1, self.rank + 1), pa.int32()),
                          "sigma": pa.array(np.asarray(self.sigma, dtype=float)),
                          "vector": pa.array([np.asarray(v, dtype=float) for v in self.components],
                                             pa.list_(pa.float64()))})
        return spark.createDataFrame(table)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the basis and the mean as parquet tables under ``path``."""
        self.to_frame(spark).write.parquet(f"{path}/components")
        spark.createDataFrame([([float(v) for v in self.mean], self.n_samples)],
                              "mean array<double>, n_samples long").write.parquet(f"{path}/mean")

    @staticmethod
    def load(spark: SparkSession, path: str, k: int | None = None) -> "Basis":
        """The saved basis, or its leading ``k`` components."""
        # a basis is bounded by the vector width; it comes back through Arrow
        table = spark.read.parquet(f"{path}/components")
        comps = (table if k is None else table.where(F.col("component") <= k)).orderBy("component").toPandas()
        mean_row = spark.read.parquet(f"{path}/mean").collect()[0]
        d = len(mean_row["mean"])
        vectors = (np.vstack([np.asarray(v, dtype=float) for v in comps["vector"]]) if len(comps)
                   else np.zeros((0, d)))
        return Basis(np.array(mean_row["mean"], dtype=float), comps["sigma"].to_numpy(dtype=float),
                     vectors, int(mean_row["n_samples"]))


def mean_vector(df: DataFrame, col: str) -> tuple[np.ndarray, int]:
    """Element-wise mean of an array column and the number of rows."""
    stats = df.select(Summarizer.metrics("mean", "count").summary(array_to_vector(F.col(col))).alias("s"))
    row = stats.collect()[0]["s"]
    if row is None or row["count"] == 0:
        raise ValueError("mean of an empty set of vectors")
    return np.asarray(row["mean"].toArray(), dtype=float), int(row["count"])


def center_vectors(df: DataFrame, col: str, mean: np.ndarray | list[float], out: str | None = None) -> DataFrame:
    """Subtract ``mean`` element-wise from ``col`` (no scaling)."""
    m = F.array(*[F.lit(float(v)) for v in mean])
    return df.withColumn(out or col, F.zip_with(F.col(col), m, lambda x, y: x - y))


def _stack(values: pd.Series, d: int) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, d))
    return np.vstack([np.asarray(v, dtype=float) for v in values])


def _r_rows(r: np.ndarray, tag: int) -> pd.DataFrame:
    return pd.DataFrame({"grp": [tag] * r.shape[0], "row": list(range(r.shape[0])),
                         "vals": [row for row in r]})


_R_SCHEMA = "grp long, row int, vals array<double>"


def _partition_r(col: str, d: int, mean: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, d))
        for pdf in pieces(batches, d):
            x = _stack(pdf[col], d) - mean
            r = np.linalg.qr(np.vstack([r, x]), mode="r")
        if r.shape[0]:
            yield _r_rows(r, TaskContext.get().partitionId())
    return run


def _merge_r(d: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        stacked = _stack(pdf["vals"], d)
        r = np.linalg.qr(stacked, mode="r")
        return _r_rows(r, int(pdf["grp"].iloc[0]))
    return run


def tsqr_r(df: DataFrame, col: str, d: int, mean: np.ndarray) -> np.ndarray:
    """Upper-triangular ``R`` of the centred rows (``Xc = Q R``) by tree TSQR."""
    # each level is written out, so the next one (and the final collect) never recomputes the QR of the raw
    # rows, and its tasks read the factors of several earlier ones from there without a shuffle
    ship_package(df.sparkSession)
    level = materialize(df.select(col).mapInPandas(_partition_r(col, d, mean), _R_SCHEMA))
    while (tasks := level.rdd.getNumPartitions()) > 1:
        level = materialize(level.coalesce(-(-tasks // MERGE_FAN_IN)).mapInPandas(_partition_r("vals", d, np.zeros(d)), _R_SCHEMA))
    rows = level.select("vals").toArrow()["vals"].combine_chunks()
    if not len(rows):
        raise ValueError("SVD of an empty set of vectors")
    return np.asarray(rows.flatten()).reshape(len(rows), d)


def orient(components: np.ndarray) -> np.ndarray:
    """Flip each component so its largest-magnitude entry (first on ties) is positive."""
    out = components.copy()
    for i, v in enumerate(out):
        j = int(np.argmax(np.abs(v)))
        if v[j] < 0:
            out[i] = -v
    return out


def vector_width(df: DataFrame, col: str) -> int:
    """The common length of an array column; differing lengths are an error."""
    w = df.agg(F.min(F.size(col)).alias("lo"), F.max(F.size(col)).alias("hi")).collect()[0]
    if w["lo"] is None:
        raise ValueError("no vectors")
    if w["lo"] != w["hi"]:
        raise ValueError(f"vectors of different lengths ({w['lo']}..{w['hi']})")
    return int(w["lo"])


def checked_mean(df: DataFrame, col: str) -> tuple[int, np.ndarray, int]:
    """Vector width, mean and row count in one pass, rejecting nulls, NaN and ragged rows."""
    v = F.col(col)
    # true with a NaN, null with a null; looking at each number in a lambda takes longer than the mean itself
    bad = F.coalesce(F.arrays_overlap(v, F.array(F.lit(float("nan")))), F.lit(True))
    try:
        row = df.agg(F.count_if(bad).alias("bad"), F.min(F.size(v)).alias("lo"), F.max(F.size(v)).alias("hi"),
                     Summarizer.metrics("mean", "count").summary(array_to_vector(v)).alias("s")).first()
    except Exception:
        # nulls or vectors of different lengths make the mean fail; say so plainly
        if df.where(bad).limit(1).count():
            raise ValueError("basis input has null or NaN values") from None
        vector_width(df, col)
        raise
    if row["bad"]:
        raise ValueError("basis input has null or NaN values")
    if row["lo"] is None or row["s"] is None or row["s"]["count"] == 0:
        raise ValueError("basis of an empty set of vectors")
    if row["lo"] != row["hi"]:
        raise ValueError(f"vectors of different lengths ({row['lo']}..{row['hi']})")
    return int(row["lo"]), np.asarray(row["s"]["mean"].toArray(), dtype=float), int(row["s"]["count"])


def basis_fit(df: DataFrame, col: str, k: int | None = None, rcond: float = RCOND,
              max_width: int = MAX_EXACT_WIDTH, block: int = WIDE_BLOCK) -> Basis:
    """Exact SVD of the centred rows of ``col``.

    Components come in descending σ, σ below ``rcond·σ₁`` are dropped, each
    component's largest-magnitude entry is positive, and ``k`` keeps only the
    leading components.  Rows must be free of nulls and share one length.
    Vectors wider than ``max_width`` take the exact transposed path when
    there are at most ``max_width`` rows, and blocks of rows when there are
    more (``wide_basis``, which can also leave the components in a table).
    """
    d, mean, n = checked_mean(df, col)
    if d > max_width:
        if n <= max_width:
            return _basis_fit_wide(df, col, d, mean, n, k, rcond, block)
        from statspark.operators.wide_basis import basis_fit_blocks
        return basis_fit_blocks(df, col, k, rcond)
    r = tsqr_r(df, col, d, mean)
    _, s, vt = np.linalg.svd(r, full_matrices=False)
    s, vt = _kept(s, vt, k, rcond)
    return Basis(mean, s, orient(vt), n)


def _kept(s: np.ndarray, rows: np.ndarray, k: int | None, rcond: float) -> tuple[np.ndarray, np.ndarray]:
    """Singular values at or above ``rcond·σ₁`` (then the first ``k``) and their rows."""
    keep = s >= rcond * s[0] if len(s) and s[0] > 0 else np.zeros(len(s), dtype=bool)
    s, rows = s[keep], rows[keep]
    if k is not None:
        s, rows = s[:k], rows[:k]
    return s, rows


_BLOCK_SCHEMA = "block int, i long, part array<double>"


def _block_matrix(pdf: pd.DataFrame, n: int, mean_slice: np.ndarray) -> np.ndarray:
    """The centred ``B × n`` slice of a pixel block: column ``i`` is sample ``i``'s slice."""
    m = np.zeros((len(mean_slice), n))
    for i, part in zip(pdf["i"], pdf["part"]):
        m[:, int(i)] = np.asarray(part, dtype=float) - mean_slice
    return m


def _block_r(n: int, bc, width: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        b = int(pdf["block"].iloc[0])
        mean = bc.value
        r = np.linalg.qr(_block_matrix(pdf, n, mean[b * width:(b + 1) * width]), mode="r")
        return _r_rows(r, b)
    return run


def _block_components(n: int, bc, width: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        b = int(pdf["block"].iloc[0])
        mean, w_scaled = bc.value
        piece = _block_matrix(pdf, n, mean[b * width:(b + 1) * width]) @ w_scaled   # B × r
        return pd.DataFrame({"block": [b], "vals": [piece.ravel()], "rows": [piece.shape[0]]})
    return run


def _basis_fit_wide(df: DataFrame, col: str, d: int, mean: np.ndarray, n: int, k: int | None,
                    rcond: float, block: int) -> Basis:
    """Exact SVD of ``n`` centred rows of width ``d > n`` through the transposed data.

    With ``Xcᵀ = Q R`` (``R`` is ``n × n``) and ``R = U Σ Wᵀ``, the centred
    rows are ``Xc = W Σ (Q U)ᵀ``: σ comes from ``R``, and the components
    ``(Q U)ᵀ = Σ⁻¹ Wᵀ Xc`` are one product per pixel block.
    """
    from statspark.operators.joins import storage_index
    spark = df.sparkSession
    ship_package(spark)
    indexed = storage_index(df.select(col), "i")
    n_blocks = -(-d // block)
    cut = F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)),
                      lambda b: F.struct(b.cast("int").alias("block"),
                                         F.slice(F.col(col), b * block + 1, block).alias("part")))
    blocks = materialize(indexed.select("i", F.inline(cut)).select("block", "i", "part"))
    mean_bc = spark.sparkContext.broadcast(mean)
    level = materialize(blocks.groupBy("block").applyInPandas(_block_r(n, mean_bc, block), _R_SCHEMA)
                        .withColumnRenamed("block", "grp"))
    while level.select("grp").distinct().count() > 1:
        level = materialize(level.withColumn("grp", F.floor(F.col("grp") / MERGE_FAN_IN).cast("long"))
                            .groupBy("grp").applyInPandas(_merge_r(n), _R_SCHEMA))
    r = np.vstack([np.asarray(row["vals"], dtype=float) for row in level.orderBy("row").collect()])
    _, s, wt = np.linalg.svd(r, full_matrices=False)
    s, wt = _kept(s, wt, k, rcond)
    if not len(s):
        return Basis(mean, s, np.zeros((0, d)), n)
    both_bc = spark.sparkContext.broadcast((mean, wt.T / s))
    pieces = blocks.groupBy("block").applyInPandas(_block_components(n, both_bc, block),
                                                   "block int, vals array<double>, rows int")
    comps = np.zeros((len(s), d))
    for row in pieces.collect():
        b, rows = int(row["block"]), int(row["rows"])
        comps[:, b * block: b * block + rows] = np.asarray(row["vals"], dtype=float).reshape(rows, len(s)).T
    comps /= np.linalg.norm(comps, axis=1, keepdims=True)
    return Basis(mean, s, orient(comps), n)


def _power_pass(col: str, d: int, mean: np.ndarray, v: np.ndarray):
    l = v.shape[1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((d, l))
        gram = np.zeros((l, l))
        for pdf in pieces(batches, d):
            x = _stack(pdf[col], d) - mean
            y = x @ v
            acc += x.T @ y
            gram += y.T @ y
        yield pd.DataFrame({"part": [np.concatenate([acc.ravel(), gram.ravel()])]})
    return run


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    s = parts.select(Summarizer.metrics("sum").summary(array_to_vector("part")).alias("s")).collect()[0]["s"]
    return np.asarray(s["sum"].toArray(), dtype=float)[:size] if s is not None else np.zeros(size)


def basis_fit_approx(df: DataFrame, col: str, k: int = 20, oversample: int = 10, passes: int = 6,
                     seed: int = 7) -> Basis:
    """Leading ``k`` singular values and components by randomised subspace iteration.

    Every pass is one distributed aggregate of ``Xᵀ(X V)`` (a ``d × l``
    matrix) over the centred rows; the final Rayleigh-Ritz step uses the
    ``l × l`` Gram matrix ``(XV)ᵀ(XV)`` from the same pass.
    """
    d, mean, n = checked_mean(df, col)
    l = min(d, k + oversample)
    rng = np.random.default_rng(seed)
    v, _ = np.linalg.qr(rng.standard_normal((d, l)))
    data = df.select(col)
    ship_package(df.sparkSession)
    for _ in range(passes):
        flat = _summed(data.mapInPandas(_power_pass(col, d, mean, v), "part array<double>"), d * l + l * l)
        w = flat[: d * l].reshape(d, l)
        v, _ = np.linalg.qr(w)
    flat = _summed(data.mapInPandas(_power_pass(col, d, mean, v), "part array<double>"), d * l + l * l)
    gram = flat[d * l:].reshape(l, l)
    evals, evecs = np.linalg.eigh(gram)
    order = np.argsort(evals)[::-1][:k]
    sigma = np.sqrt(np.clip(evals[order], 0.0, None))
    comps = (v @ evecs[:, order]).T
    comps /= np.linalg.norm(comps, axis=1, keepdims=True)
    return Basis(mean, sigma, orient(comps), n)


def _project_batches(col: str, key_cols: list[str], bc, r: int, mode: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mean, comps = bc.value
        u = comps[:r]
        d = mean.shape[0]
        for pdf in pieces(batches, d):
            x = _stack(pdf[col], d) - mean
            w = x @ u.T
            out = pdf[key_cols].copy()
            if mode == "weights":
                out["weights"] = list(w)
            elif mode == "reconstruct":
                rec = w @ u
                out["original"] = list(x)
                out["reconstruction"] = list(rec)
            elif mode == "all":
                rec = w @ u
                length = np.linalg.norm(x, axis=1)
                out["weights"], out["reconstruction"] = list(w), list(rec)
                out["rel_error"] = np.linalg.norm(x - rec, axis=1) / np.where(length > 0, length, 1.0)
            elif mode == "error":
                rec = w @ u
                nx = np.linalg.norm(x, axis=1)
                ne = np.linalg.norm(x - rec, axis=1)
                out["rel_error"] = np.where(nx > 0, ne / np.where(nx > 0, nx, 1.0), 0.0)
            yield out
    return run


def _broadcast_basis(df: DataFrame, basis: Basis, r: int | None = None):
    """Ship the mean and the first ``r`` components (all when ``r`` is None) once per executor."""
    ship_package(df.sparkSession)
    comps = basis.components if r is None else basis.components[:r]
    return df.sparkSession.sparkContext.broadcast((basis.mean, comps))


def _key_schema(df: DataFrame, key_cols: list[str]) -> list[T.StructField]:
    return [df.schema[c] for c in key_cols]


def basis_project(df: DataFrame, basis: Basis, r: int, col: str, key_cols: list[str]) -> DataFrame:
    """Weights on the first ``r`` components: ``U_rᵀ(x − mean)`` as ``weights`` (array)."""
    r = min(r, basis.rank)
    schema = T.StructType(_key_schema(df, key_cols) + [T.StructField("weights", T.ArrayType(T.DoubleType()))])
    return df.select(*key_cols, col).mapInPandas(
        _project_batches(col, key_cols, _broadcast_basis(df, basis, r), r, "weights"), schema)


def basis_reconstruct(df: DataFrame, basis: Basis, r: int, col: str, key_cols: list[str],
                      add_mean: bool = False) -> DataFrame:
    """Rank-``r`` approximation beside the centred original (``original``, ``reconstruction``)."""
    r = min(r, basis.rank)
    arr = T.ArrayType(T.DoubleType())
    schema = T.StructType(_key_schema(df, key_cols) + [T.StructField("original", arr),
                                                       T.StructField("reconstruction", arr)])
    out = df.select(*key_cols, col).mapInPandas(
        _project_batches(col, key_cols, _broadcast_basis(df, basis, r), r, "reconstruct"), schema)
    if add_mean:
        out = center_vectors(out, "reconstruction", -basis.mean)
    return out


def basis_describe(df: DataFrame, basis: Basis, r: int, col: str, key_cols: list[str]) -> DataFrame:
    """``weights``, ``reconstruction`` (mean not added) and ``rel_error`` of every row at rank ``r``, in one pass."""
    r, arr = min(r, basis.rank), T.ArrayType(T.DoubleType())
    schema = T.StructType(_key_schema(df, key_cols) + [T.StructField("weights", arr), T.StructField("reconstruction", arr),
                                                       T.StructField("rel_error", T.DoubleType())])
    return df.select(*key_cols, col).mapInPandas(
        _project_batches(col, key_cols, _broadcast_basis(df, basis, r), r, "all"), schema)


def reconstruction_error(df: DataFrame, basis: Basis, r: int, col: str, key_cols: list[str]) -> DataFrame:
    """``rel_error = |x − U_r U_rᵀ x| / |x|`` with ``x`` the centred row (0 when ``x = 0``)."""
    r = min(r, basis.rank)
    schema = T.StructType(_key_schema(df, key_cols) + [T.StructField("rel_error", T.DoubleType())])
    return df.select(*key_cols, col).mapInPandas(
        _project_batches(col, key_cols, _broadcast_basis(df, basis, r), r, "error"), schema)


def _error_curve_batches(col: str, bc):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mean, comps = bc.value
        d, k = mean.shape[0], comps.shape[0]
        total = np.zeros(k)
        count = 0
        for pdf in pieces(batches, d):
            x = _stack(pdf[col], d) - mean
            if not len(x):
                continue
            w = x @ comps.T
            # residual at rank r: the part outside all K components plus the
            # weights beyond r; summing tails avoids cancelling |x|² − Σ w²
            outside = np.sum((x - w @ comps) ** 2, axis=1)
            tails = np.cumsum((w * w)[:, ::-1], axis=1)[:, ::-1]
            beyond = np.concatenate([tails[:, 1:], np.zeros((len(x), 1))], axis=1)
            resid = outside[:, None] + beyond
            nx = np.sqrt(np.sum(x * x, axis=1))
            rel = np.where(nx[:, None] > 0, np.sqrt(resid) / np.where(nx > 0, nx, 1.0)[:, None], 0.0)
            total += rel.sum(axis=0)
            count += len(x)
        if count:
            yield pd.DataFrame({"rank": np.arange(1, k + 1, dtype=np.int32), "err_sum": total,
                                "n": np.full(k, count, dtype=np.int64)})
    return run


def rank_error_curve(df: DataFrame, basis: Basis, col: str) -> DataFrame:
    """Mean relative reconstruction error of the rows for every rank ``1..K``.

    For orthonormal components ``|x − U_r U_rᵀ x|² = |x − U Uᵀ x|² +
    Σ_{k>r} w_k²``, so one product per batch gives every rank and the curve
    never rises with ``r``.  Each task emits one partial sum per rank; a
    grouped sum finishes the mean.
    """
    parts = df.select(col).mapInPandas(_error_curve_batches(col, _broadcast_basis(df, basis)),
                                       "rank int, err_sum double, n long")
    return parts.groupBy("rank").agg((F.sum("err_sum") / F.sum("n")).alias("mean_rel_error"),
                                     F.sum("n").alias("n_probes"))


def cumulative_share(spectrum: DataFrame, power: int = 1, sigma: str = "sigma",
                     component: str = "component") -> DataFrame:
    """Each component's share of ``Σσ^p`` and the running share.

    A spectrum has at most one row per dimension, so the unpartitioned
    window runs over a bounded, model-sized table.
    """
    val = F.pow(F.col(sigma), F.lit(float(power))) if power != 1 else F.col(sigma)
    total = F.sum(val).over(Window.partitionBy())
    running = F.sum(val).over(Window.orderBy(component).rowsBetween(Window.unboundedPreceding, 0))
    return spectrum.select(component, sigma, (val / total).alias("share"), (running / total).alias("cumulative"))


def choose_rank(spectrum: DataFrame, threshold: float = 0.95, power: int = 1) -> DataFrame:
    """One row: the first component whose running share reaches ``threshold``."""
    shares = cumulative_share(spectrum, power)
    return shares.where(F.col("cumulative") >= F.lit(threshold)).agg(F.min("component").alias("rank"))


def rank_for(basis: Basis, threshold: float = 0.95, power: int = 1) -> int:
    """Rank chosen at ``threshold`` of ``Σσ^p`` from a fitted basis (bounded, on the driver)."""
    vals = basis.sigma ** power
    if not len(vals):
        raise ValueError("empty basis")
    run = np.cumsum(vals) / vals.sum()
    hits = np.nonzero(run >= threshold)[0]
    return int(hits[0] + 1) if len(hits) else int(len(vals))


def largest_weights(col: str = "weights", k: int = 10) -> F.Column:
    """The ``k`` largest signed weights as ``(neg, component, weight)``, ties to the lower component."""
    pairs = F.transform(F.col(col), lambda w, i: F.struct((-w).alias("neg"), (i + 1).alias("component"), w.alias("weight")))
    return F.slice(F.array_sort(pairs), 1, k)


def top_components(weights: DataFrame, k: int = 10, col: str = "weights", key_cols: list[str] | None = None) -> DataFrame:
    """Each row's ``min(k, r)`` largest signed weights with component and rank.

    Sorting happens inside each row's array, so there is no shuffle.
    """
    key_cols = key_cols or []
    top = largest_weights(col, k)
    return weights.select(*key_cols, F.posexplode(top).alias("pos", "t")).select(
        *key_cols, (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.component").cast("int").alias("component"), F.col("t.weight").alias("weight"))


def explode_weights(weights: DataFrame, key_cols: list[str], col: str = "weights") -> DataFrame:
    """``(keys, component, weight)`` rows from a weights array (components from 1)."""
    return weights.select(*key_cols, F.posexplode(col).alias("pos", "weight")).select(
        *key_cols, (F.col("pos") + 1).cast("int").alias("component"), "weight")


def pixel_grid(df: DataFrame, col: str, height: str, key_cols: list[str]) -> DataFrame:
    """One row per vector element with 1-based ``row`` and ``col`` (column-major order)."""
    h = F.col(height)
    exploded = df.select(*key_cols, height, F.posexplode(col).alias("i", "value"))
    return exploded.select(*key_cols, ((F.col("i") % h) + 1).cast("int").alias("row"),
                           (F.floor(F.col("i") / h) + 1).cast("int").alias("col"), "value")
