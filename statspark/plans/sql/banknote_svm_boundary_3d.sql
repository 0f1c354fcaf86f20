WITH clean AS (
    SELECT DISTINCT ON (note_id) note_id, variance, skewness, kurtosis, entropy, label
    FROM banknote_measures
    WHERE variance IS NOT NULL AND skewness IS NOT NULL AND kurtosis IS NOT NULL
      AND entropy IS NOT NULL AND label IS NOT NULL
)
SELECT note_id, CAST(level AS INTEGER) AS level, variance AS x1, skewness AS x2,
       (((level::DOUBLE + (-55.0 / 109.0)) - (8.0 / 109.0) * variance) - (-16.0 / 109.0) * skewness)
       / (15.0 / 109.0) AS x3
FROM clean, (SELECT unnest([-1, 0, 1]) AS level)
