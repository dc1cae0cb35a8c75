-- uses: run_winners
SELECT model_id, series_id, run_id, family, mape, lag(model_id) OVER runs AS replaced_id,
    registered_at AS valid_from, lead(registered_at) OVER runs AS valid_to
FROM run_winners m
WHERE NOT EXISTS (
    SELECT 1 FROM run_winners e WHERE e.series_id = m.series_id AND e.run_id < m.run_id AND e.mape <= m.mape)
WINDOW runs AS (PARTITION BY series_id ORDER BY run_id)
