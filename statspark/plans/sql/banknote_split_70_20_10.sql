WITH clean AS (
    SELECT DISTINCT ON (note_id) note_id, variance, skewness, kurtosis, entropy, label
    FROM banknote_measures
    WHERE variance IS NOT NULL AND skewness IS NOT NULL AND kurtosis IS NOT NULL
      AND entropy IS NOT NULL AND label IS NOT NULL
), ranked AS (
    SELECT note_id,
           row_number() OVER (ORDER BY ('0x' || substr(md5('123:' || CAST(note_id AS VARCHAR)), 1, 13))::BIGINT,
                                       note_id) AS rn,
           count(*) OVER () AS n
    FROM clean
)
SELECT note_id,
       CASE WHEN rn <= round_even(0.7::DOUBLE * n, 0) THEN 'train'
            WHEN rn <= round_even(0.7::DOUBLE * n, 0) + round_even(0.2::DOUBLE * n, 0) THEN 'val'
            ELSE 'test' END AS split
FROM ranked
