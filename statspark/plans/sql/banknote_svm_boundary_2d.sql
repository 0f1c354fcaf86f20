WITH clean AS (
    SELECT DISTINCT ON (note_id) note_id, variance, skewness, kurtosis, entropy, label
    FROM banknote_measures
    WHERE variance IS NOT NULL AND skewness IS NOT NULL AND kurtosis IS NOT NULL
      AND entropy IS NOT NULL AND label IS NOT NULL
), ext AS (
    SELECT min(variance) - 10.0 AS lo, max(variance) + 10.0 AS hi FROM clean
), pts AS (
    SELECT p AS point, lo + (hi - lo) * (p - 1)::DOUBLE / 99.0 AS x1 FROM ext, range(1, 101) t(p)
)
SELECT CAST(level AS INTEGER) AS level, CAST(point AS INTEGER) AS point, x1,
       ((level::DOUBLE + (-15.0 / 41.0)) - (8.0 / 41.0) * x1) / (-10.0 / 41.0) AS x2
FROM pts, (SELECT unnest([-1, 0, 1]) AS level)
