WITH clean AS (
    SELECT DISTINCT ON (note_id) note_id, variance, skewness, kurtosis, entropy, label
    FROM banknote_measures
    WHERE variance IS NOT NULL AND skewness IS NOT NULL AND kurtosis IS NOT NULL
      AND entropy IS NOT NULL AND label IS NOT NULL
)
SELECT note_id, label::DOUBLE AS response,
       [variance::DOUBLE, skewness::DOUBLE, kurtosis::DOUBLE, entropy::DOUBLE] AS features
FROM clean
