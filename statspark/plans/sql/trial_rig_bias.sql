-- Success rate of each rig over all clean trials of its runs, beside the rate the runs were set up with
WITH runs AS (
    SELECT run_id, mu, coalesce(lower(regexp_replace(rig, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS rig FROM trial_runs),
per_rig AS (
    SELECT rig, count(DISTINCT run_id) AS n_runs, count(*) AS n_trials, avg(outcome) AS success_rate, avg(mu) AS expected_rate
    FROM (SELECT DISTINCT ON (trial_id) * FROM coin_trials WHERE outcome IS NOT NULL) JOIN runs USING (run_id)
    GROUP BY rig)
SELECT *, abs(success_rate - expected_rate) AS deviation,
       2 * exp(-2 * (success_rate - expected_rate) ** 2 * n_trials) AS bound
FROM per_rig
