WITH clean AS (
    SELECT DISTINCT ON (note_id) note_id, variance, skewness, kurtosis, entropy, label
    FROM banknote_measures
    WHERE variance IS NOT NULL AND skewness IS NOT NULL AND kurtosis IS NOT NULL
      AND entropy IS NOT NULL AND label IS NOT NULL
), scored AS (
    SELECT note_id, ((((0.0::DOUBLE + variance * (-1.0)::DOUBLE) + skewness * (-0.2)::DOUBLE)
          + kurtosis * (-0.25)::DOUBLE) + entropy * 0.1::DOUBLE) - 0.5::DOUBLE AS score,
           CASE WHEN label = 1 THEN 1 ELSE -1 END AS y
    FROM clean
)
SELECT count(*)::BIGINT AS n_rows, avg(CASE WHEN (CASE WHEN score >= 0 THEN 1 ELSE -1 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored
