SELECT DISTINCT series_id, respondent, period AT TIME ZONE 'UTC' AS period, if(isfinite(value), value, NULL) AS value
FROM demand_hourly
