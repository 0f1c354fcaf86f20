WITH clean AS (
    SELECT DISTINCT ON (trial_id) trial_id, run_id, unit_id, flip_no, outcome, recorded_at
    FROM coin_trials WHERE outcome IS NOT NULL
), units AS (
    SELECT run_id, unit_id, count(*)::BIGINT AS n_trials, sum(outcome)::BIGINT AS n_success,
           sum(outcome)::DOUBLE / count(*)::DOUBLE AS rate
    FROM clean GROUP BY run_id, unit_id
)
SELECT c.trial_id, c.run_id, c.unit_id, c.flip_no, c.outcome, c.recorded_at, r.mu
FROM clean c JOIN trial_runs r USING (run_id)
