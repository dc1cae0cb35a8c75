WITH trials AS (
    SELECT DISTINCT * FROM tuning_trials
), searches AS (
    SELECT series_id, run_id, family, count(*) AS n_trials, count(*) - count(*) FILTER (isfinite(val_mape)) AS n_failed
    FROM trials GROUP BY ALL
), best AS (
    SELECT * FROM trials WHERE isfinite(val_mape)
    QUALIFY row_number() OVER (PARTITION BY series_id, run_id, family ORDER BY val_mape, trial_number, trial_id) = 1
)
SELECT searches.*, trial_id, trial_number, params, val_mape FROM searches LEFT JOIN best USING (series_id, run_id, family)
