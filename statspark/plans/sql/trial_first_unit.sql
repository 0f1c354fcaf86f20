WITH clean AS (
    SELECT DISTINCT ON (trial_id) trial_id, run_id, unit_id, flip_no, outcome, recorded_at
    FROM coin_trials WHERE outcome IS NOT NULL
), units AS (
    SELECT run_id, unit_id, count(*)::BIGINT AS n_trials, sum(outcome)::BIGINT AS n_success,
           sum(outcome)::DOUBLE / count(*)::DOUBLE AS rate
    FROM clean GROUP BY run_id, unit_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY unit_id) AS rk FROM units
)
SELECT run_id, unit_id, n_trials, rate FROM ranked WHERE rk = 1
