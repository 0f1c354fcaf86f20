WITH clean AS (
    SELECT DISTINCT ON (note_id) note_id, variance, skewness, kurtosis, entropy, label
    FROM banknote_measures
    WHERE variance IS NOT NULL AND skewness IS NOT NULL AND kurtosis IS NOT NULL
      AND entropy IS NOT NULL AND label IS NOT NULL
)
SELECT 'variance' AS feature, min(variance) - 10.0 AS lo, max(variance) + 10.0 AS hi FROM clean
UNION ALL SELECT 'skewness', min(skewness) - 10.0, max(skewness) + 10.0 FROM clean
UNION ALL SELECT 'kurtosis', min(kurtosis) - 10.0, max(kurtosis) + 10.0 FROM clean
UNION ALL SELECT 'entropy', min(entropy) - 10.0, max(entropy) + 10.0 FROM clean
