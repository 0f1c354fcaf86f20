WITH clean AS (
    SELECT DISTINCT ON (trial_id) trial_id, run_id, unit_id, flip_no, outcome, recorded_at
    FROM coin_trials WHERE outcome IS NOT NULL
), units AS (
    SELECT run_id, unit_id, count(*)::BIGINT AS n_trials, sum(outcome)::BIGINT AS n_success,
           sum(outcome)::DOUBLE / count(*)::DOUBLE AS rate
    FROM clean GROUP BY run_id, unit_id
), counts AS (
    SELECT n_trials AS n, count(*)::BIGINT AS n_units FROM units GROUP BY n_trials
), grid AS (SELECT i, (0.075::DOUBLE * i::DOUBLE) / 999.0::DOUBLE AS eps FROM range(1000) t(i))
SELECT n, eps, n_units, 2.0 * exp(((-2.0 * eps) * eps) * n::DOUBLE) AS bound FROM counts, grid
