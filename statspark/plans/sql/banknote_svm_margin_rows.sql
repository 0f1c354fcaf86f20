WITH clean AS (
    SELECT DISTINCT ON (note_id) note_id, variance, skewness, kurtosis, entropy, label
    FROM banknote_measures
    WHERE variance IS NOT NULL AND skewness IS NOT NULL AND kurtosis IS NOT NULL
      AND entropy IS NOT NULL AND label IS NOT NULL
), scored AS (
    SELECT CASE WHEN label = 1 THEN 1 ELSE -1 END AS y,
           (CASE WHEN label = 1 THEN 1 ELSE -1 END)
             * ((((0.0 + variance * -1.0) + skewness * -0.2) + kurtosis * -0.25) + entropy * 0.1 - 0.5) AS m
    FROM clean
)
SELECT y::INTEGER AS label,
       CASE WHEN m >= 1 THEN 'outside' WHEN m > 0 THEN 'inside' ELSE 'wrong' END AS zone,
       count(*)::BIGINT AS n, avg(greatest(0.0, 1.0 - m)) AS mean_hinge
FROM scored GROUP BY 1, 2
