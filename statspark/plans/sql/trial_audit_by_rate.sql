WITH clean AS (
    SELECT DISTINCT ON (trial_id) trial_id, run_id, unit_id, flip_no, outcome, recorded_at
    FROM coin_trials WHERE outcome IS NOT NULL
), units AS (
    SELECT run_id, unit_id, count(*)::BIGINT AS n_trials, sum(outcome)::BIGINT AS n_success,
           sum(outcome)::DOUBLE / count(*)::DOUBLE AS rate
    FROM clean GROUP BY run_id, unit_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY unit_id) AS rk_first,
              row_number() OVER (PARTITION BY run_id ORDER BY rate, unit_id) AS rk_min
    FROM units
), picks AS (
    SELECT f.run_id, r.mu, abs(f.rate - r.mu) AS dev_first, abs(m.rate - r.mu) AS dev_min,
           least(f.n_trials, m.n_trials) AS n_pick
    FROM (SELECT * FROM ranked WHERE rk_first = 1) f
    JOIN (SELECT * FROM ranked WHERE rk_min = 1) m USING (run_id)
    JOIN trial_runs r ON r.run_id = f.run_id
), grid AS (SELECT i, (0.075::DOUBLE * i::DOUBLE) / 999.0::DOUBLE AS eps FROM range(1000) t(i))
SELECT mu, eps, count(*)::BIGINT AS n_runs,
       count_if(dev_first > eps)::DOUBLE / count(*)::DOUBLE AS first_exceedance,
       count_if(dev_min > eps)::DOUBLE / count(*)::DOUBLE AS min_exceedance,
       2.0 * exp(((-2.0 * eps) * eps) * min(n_pick)::DOUBLE) AS bound
FROM picks, grid GROUP BY mu, eps
