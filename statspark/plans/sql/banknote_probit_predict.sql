WITH clean AS (
    SELECT DISTINCT ON (note_id) note_id, variance, skewness, kurtosis, entropy, label
    FROM banknote_measures
    WHERE variance IS NOT NULL AND skewness IS NOT NULL AND kurtosis IS NOT NULL
      AND entropy IS NOT NULL AND label IS NOT NULL
), eta AS (
    SELECT note_id, label,
           ((((0.0::DOUBLE + variance * (-0.8)::DOUBLE) + skewness * (-0.15)::DOUBLE)
             + kurtosis * (-0.2)::DOUBLE) + entropy * 0.05::DOUBLE) - (-0.3)::DOUBLE AS x
    FROM clean
), parts AS (
    SELECT note_id, label, x, abs(x) AS a, exp((-abs(x) * abs(x)) / 2.0) AS e FROM eta
), cdf AS (
    SELECT note_id, label, x,
           CASE WHEN a > 37.0 THEN 0.0
                WHEN a < 7.07106781186547 THEN
                  (e * ((((((3.52624965998911e-02 * a + 0.700383064443688) * a + 6.37396220353165) * a
                    + 33.912866078383) * a + 112.079291497871) * a + 221.213596169931) * a + 220.206867912376))
                  / (((((((8.83883476483184e-02 * a + 1.75566716318264) * a + 16.064177579207) * a
                    + 86.7807322029461) * a + 296.564248779674) * a + 637.333633378831) * a
                    + 793.826512519948) * a + 440.413735824752)
                ELSE e / (a + 1.0 / (a + 2.0 / (a + 3.0 / (a + 4.0 / (a + 0.65))))) / 2.506628274631
           END AS lower_tail
    FROM parts
)
SELECT note_id, CASE WHEN x > 0 THEN 1.0 - lower_tail ELSE lower_tail END AS probability,
       CAST(CASE WHEN (CASE WHEN x > 0 THEN 1.0 - lower_tail ELSE lower_tail END) >= 0.5 THEN 1 ELSE 0 END AS INTEGER)
         AS prediction,
       label
FROM cdf
