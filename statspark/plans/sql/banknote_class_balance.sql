WITH clean AS (
    SELECT DISTINCT ON (note_id) note_id, variance, skewness, kurtosis, entropy, label
    FROM banknote_measures
    WHERE variance IS NOT NULL AND skewness IS NOT NULL AND kurtosis IS NOT NULL
      AND entropy IS NOT NULL AND label IS NOT NULL
), counts AS (
    SELECT l.label, coalesce(c.n, 0)::BIGINT AS n
    FROM (SELECT 0 AS label UNION ALL SELECT 1) l
    LEFT JOIN (SELECT label, count(*) AS n FROM clean GROUP BY label) c USING (label)
)
SELECT CAST(label AS INTEGER) AS label, n, round_even((n::DOUBLE / sum(n) OVER ()) * 1000.0, 0) / 1000.0 AS share FROM counts
