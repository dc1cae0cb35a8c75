SELECT * REPLACE (
    registered_at AT TIME ZONE 'UTC' AS registered_at,
    if(isfinite(fit_time_sec), fit_time_sec, NULL) AS fit_time_sec,
    if(isfinite(rmse), rmse, NULL) AS rmse,
    if(isfinite(mae), mae, NULL) AS mae,
    if(isfinite(mape), mape, NULL) AS mape,
    if(isfinite(r2), r2, NULL) AS r2)
FROM model_versions
