WITH clean AS (
    SELECT DISTINCT ON (note_id) note_id, variance, skewness, kurtosis, entropy, label
    FROM banknote_measures
    WHERE variance IS NOT NULL AND skewness IS NOT NULL AND kurtosis IS NOT NULL
      AND entropy IS NOT NULL AND label IS NOT NULL
)
SELECT variance AS x1, skewness AS x2, CAST(CASE WHEN label = 1 THEN 1 ELSE -1 END AS INTEGER) AS label,
       'train' AS kind FROM clean
UNION ALL SELECT 0.0, 8.0, NULL, 'probe'
UNION ALL SELECT 5.0, -5.0, NULL, 'probe'
