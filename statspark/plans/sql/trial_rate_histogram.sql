WITH clean AS (
    SELECT DISTINCT ON (trial_id) trial_id, run_id, unit_id, flip_no, outcome, recorded_at
    FROM coin_trials WHERE outcome IS NOT NULL
), units AS (
    SELECT run_id, unit_id, count(*)::BIGINT AS n_trials, sum(outcome)::BIGINT AS n_success,
           sum(outcome)::DOUBLE / count(*)::DOUBLE AS rate
    FROM clean GROUP BY run_id, unit_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY unit_id) AS rk_first,
              row_number() OVER (PARTITION BY run_id ORDER BY rate, unit_id) AS rk_min
    FROM units
), series AS (
    SELECT 'first' AS series, rate FROM ranked WHERE rk_first = 1
    UNION ALL SELECT 'min', rate FROM ranked WHERE rk_min = 1
), ext AS (
    SELECT series, min(rate) AS mn, max(rate) AS mx,
           CASE WHEN max(rate) > min(rate) THEN 11 ELSE 1 END AS nb,
           (max(rate) - min(rate)) / 11.0 AS w
    FROM series GROUP BY series
), bins AS (
    SELECT series, b AS bin, nb, mx,
           CASE WHEN b - 1 >= nb THEN mx ELSE mn + (b - 1)::DOUBLE * w END AS lo,
           CASE WHEN b >= nb THEN mx ELSE mn + b::DOUBLE * w END AS hi
    FROM ext, range(1, 12) t(b) WHERE b <= nb
)
SELECT b.series, CAST(b.bin AS INTEGER) AS bin, b.lo, b.hi,
       count(s.rate)::BIGINT AS n
FROM bins b LEFT JOIN series s
  ON s.series = b.series AND s.rate >= b.lo AND (s.rate < b.hi OR (b.bin = b.nb AND s.rate <= b.hi))
GROUP BY b.series, b.bin, b.lo, b.hi
