WITH t AS (
    SELECT DISTINCT ON (trial_id) trial_id, recorded_at, received_at FROM coin_trials
), hours AS (
    SELECT floor((epoch_us(received_at) - epoch_us(recorded_at)) / 3600000000.0)::BIGINT AS late_hours,
           count(*)::BIGINT AS n
    FROM t GROUP BY 1
)
SELECT late_hours, n, n::DOUBLE / sum(n) OVER () AS share,
       sum(n) OVER (ORDER BY late_hours ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE / sum(n) OVER () AS cumulative
FROM hours
