"""Column expressions used by the jobs.

All of these compile to JVM expressions (whole-stage code generation where
Spark supports it); none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Reading times look like "2026-2-4 7:5:0": year-month-day hour:minute:second,
# zero padding optional.  Second 60 would roll over into the next minute, so it is no match.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):([0-5]?\d)\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(col: ColumnOrName) -> Column:
    """Parse ``year-month-day hour:minute:second`` text into a zone-less time.

    Outer spaces are trimmed; zero padding is optional.  Anything else (text
    after the time, ``NA``, impossible dates, null) gives null.  The parts are
    read with a regular expression and assembled with
    ``try_make_timestamp_ntz``, so the result never depends on the session
    time zone.
    """
    s = F.trim(_col(col))
    ok = s.rlike(TIMESTAMP_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(s, TIMESTAMP_PATTERN, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(16,6)"))
    return F.when(ok, ts)


def time_parts(df: DataFrame, ts: str, prefix: str = "") -> DataFrame:
    """Add day of month, hour, minute and second of ``ts`` as doubles."""
    t = F.col(ts)
    return df.withColumns({
        f"{prefix}day": F.dayofmonth(t).cast("double"),
        f"{prefix}hour": F.hour(t).cast("double"),
        f"{prefix}minute": F.minute(t).cast("double"),
        f"{prefix}second": F.second(t).cast("double"),
    })


def binarize(col: ColumnOrName, threshold: float = 0.5, inclusive: bool = True) -> Column:
    """0/1 indicator of ``col >= threshold`` (or ``>`` when not inclusive).

    NaN and null give null rather than comparing above every number.
    """
    c = _col(col)
    hit = c >= F.lit(threshold) if inclusive else c > F.lit(threshold)
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("int")).otherwise(hit.cast("int"))


def linear_score(features: Sequence[ColumnOrName], w: Sequence[float], b: float) -> Column:
    """``w·x − b`` written out term by term so it stays in generated code."""
    if len(features) != len(w):
        raise ValueError(f"{len(w)} weights for {len(features)} features")
    total = F.lit(0.0)
    for c, wi in zip(features, w):
        total = total + _col(c).cast("double") * F.lit(float(wi))
    return total - F.lit(float(b))


def sign_class(score: ColumnOrName, zero_class: int | None = 1) -> Column:
    """±1 class from a score; a zero score gives ``zero_class`` (0 keeps the sign)."""
    s = _col(score)
    if zero_class is None or zero_class == 0:
        return F.signum(s).cast("int")
    return F.when(s > 0, 1).when(s < 0, -1).when(s == 0, zero_class).cast("int")


def round_half_even(col: ColumnOrName, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with ties to even, on the scaled value.

    ``0.0625`` at 3 digits gives ``0.062`` and ``2.5`` gives ``2``; Spark's
    ``round`` would round half up and ``bround`` works on the decimal text.
    """
    scale = float(10 ** digits)
    c = _col(col).cast("double")
    if digits == 0:
        return F.rint(c)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def abs_deviation(col: ColumnOrName, mu: ColumnOrName | float = 0.5) -> Column:
    """Distance of a rate from the true rate ``mu``."""
    m = F.lit(float(mu)) if isinstance(mu, (int, float)) else _col(mu)
    return F.abs(_col(col) - m)


def hoeffding_bound(eps: ColumnOrName, n: ColumnOrName | int) -> Column:
    """Hoeffding's two-sided bound ``2·exp(−2ε²n)``, not capped at 1."""
    nn = F.lit(int(n)) if isinstance(n, int) else _col(n)
    e = _col(eps)
    return F.lit(2.0) * F.exp(F.lit(-2.0) * e * e * nn.cast("double"))


def normal_cdf(col: ColumnOrName) -> Column:
    """Standard normal distribution function Φ as a JVM expression.

    Spark SQL has no ``erf``; this is Hart's double-precision rational
    approximation (as given by West, 2005), accurate to about 1e-15.
    """
    x = _col(col).cast("double")
    a = F.abs(x)
    e = F.exp(-a * a / F.lit(2.0))
    # numerator and denominator coefficients of the central rational form,
    # highest power first
    num = (3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
           112.079291497871, 221.213596169931, 220.206867912376)
    den = (8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
           296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)

    def horner(coefs: Sequence[float]) -> Column:
        acc = F.lit(coefs[0])
        for c in coefs[1:]:
            acc = acc * a + F.lit(c)
        return acc

    central = e * horner(num) / horner(den)
    # continued fraction for the far tail
    cf = a + F.lit(0.65)
    cf = a + F.lit(4.0) / cf
    cf = a + F.lit(3.0) / cf
    cf = a + F.lit(2.0) / cf
    cf = a + F.lit(1.0) / cf
    tail = e / cf / F.lit(2.506628274631)
    lower = F.when(a > F.lit(37.0), F.lit(0.0)).when(a < F.lit(7.07106781186547), central).otherwise(tail)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, F.lit(1.0) - lower).otherwise(lower)


def column_major_from_row_major(col: ColumnOrName, height: ColumnOrName, width: ColumnOrName) -> Column:
    """Reorder a row-major pixel list into column-major order.

    Output element ``i`` (0-based) is the pixel at row ``i % height``, column
    ``i div height``; row-major element ``j`` (row ``j div w``, column
    ``j % w``) moves to position ``(j % w)·h + j div w``.
    """
    v, h, w = _col(col), _col(height), _col(width)
    # Tag each element with its column-major position and sort by it.  The
    # lambdas only see their own element, so the input array is evaluated
    # once even when the optimizer inlines the expression that produced it.
    tagged = F.transform(v, lambda x, j: F.struct(((j % w) * h + F.floor(j / w).cast("int")).alias("pos"),
                                                  x.alias("value")))
    return F.transform(F.array_sort(tagged), lambda t: t["value"])


def flatten_image(col: ColumnOrName, height: ColumnOrName, width: ColumnOrName) -> Column:
    """Column-major pixel vector of an image stored row by row (``column_major_from_row_major``)."""
    return column_major_from_row_major(col, height, width)


def rescale_pixels(col: ColumnOrName, scale: float = 255.0, cap: float | None = 255.0) -> Column:
    """Scale grey levels in [0, 1] to whole numbers, ties to even, capped above."""
    v = _col(col)
    s = F.lit(float(scale))
    if cap is None:
        return F.transform(v, lambda x: F.rint(x * s))
    c = F.lit(float(cap))
    return F.transform(v, lambda x: F.when(x.isNull(), x).otherwise(F.least(c, F.rint(x * s))))


def epsilon_grid_value(i: ColumnOrName, hi: float = 0.075, points: int = 1000, lo: float = 0.0) -> Column:
    """Grid point ``lo + (hi − lo)·i/(points − 1)``, both ends included."""
    idx = _col(i).cast("double")
    if lo == 0.0:
        return F.lit(float(hi)) * idx / F.lit(float(points - 1))
    return F.lit(float(lo)) + F.lit(float(hi - lo)) * idx / F.lit(float(points - 1))
