-- Each run's unit of lowest rate by the first half of its trials, and its rate in the rest
WITH clean AS (SELECT DISTINCT ON (trial_id) * FROM coin_trials WHERE outcome IS NOT NULL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, unit_id ORDER BY flip_no, trial_id)
              <= count(*) OVER (PARTITION BY run_id, unit_id) // 2 AS first FROM clean),
units AS (
    SELECT run_id, unit_id, count(*) FILTER (first) AS n_pick, avg(outcome) FILTER (first) AS pick_rate,
           count(*) FILTER (NOT first) AS n_check, avg(outcome) FILTER (NOT first) AS check_rate
    FROM placed GROUP BY run_id, unit_id HAVING count(*) > 1)
SELECT run_id, unit_id, n_pick, pick_rate, n_check, check_rate,
       2 * exp(-2 * (pick_rate - mu) ** 2 * n_pick) AS pick_bound, 2 * exp(-2 * (check_rate - mu) ** 2 * n_check) AS check_bound
FROM units JOIN trial_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY pick_rate, unit_id) = 1
