WITH clean AS (
    SELECT DISTINCT ON (trial_id) trial_id, run_id, unit_id, flip_no, outcome, recorded_at
    FROM coin_trials WHERE outcome IS NOT NULL
), units AS (
    SELECT run_id, unit_id, count(*)::BIGINT AS n_trials, sum(outcome)::BIGINT AS n_success,
           sum(outcome)::DOUBLE / count(*)::DOUBLE AS rate
    FROM clean GROUP BY run_id, unit_id
), devs AS (
    SELECT abs(u.rate - r.mu) AS dev FROM units u JOIN trial_runs r USING (run_id)
), grid AS (SELECT i, (0.075::DOUBLE * i::DOUBLE) / 999.0::DOUBLE AS eps FROM range(1000) t(i))
SELECT eps, count_if(dev > eps)::DOUBLE / count(*)::DOUBLE AS exceedance FROM grid, devs GROUP BY eps
