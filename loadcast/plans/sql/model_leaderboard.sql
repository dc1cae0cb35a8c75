-- uses: stored_models
SELECT model_id, series_id, run_id, family, version, rmse, mae, mape, r2, fit_time_sec,
    row_number() OVER (run ORDER BY mape, registered_at, model_id)::INT AS mape_place,
    if(rmse IS NULL, NULL, row_number() OVER (run ORDER BY rmse NULLS LAST, registered_at, model_id))::INT AS rmse_place,
    mape - min(mape) OVER run AS mape_gap
FROM stored_models WHERE mape IS NOT NULL WINDOW run AS (PARTITION BY series_id, run_id)
