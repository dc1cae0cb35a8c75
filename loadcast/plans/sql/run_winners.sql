-- uses: stored_models
SELECT * FROM stored_models WHERE mape IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, run_id ORDER BY mape, registered_at, model_id) = 1
