SELECT unnest(['is_weekend', 'is_holiday', 'did_rain', 'did_snow']) AS feature, 'flag' AS kind
UNION ALL
SELECT unnest(['hour', 'day_of_week', 'month']), 'whole'
UNION ALL
SELECT unnest(['temperature_2m', 'precipitation', 'rain', 'snowfall', 'hour_sin', 'hour_cos', 'day_of_week_sin',
    'day_of_week_cos', 'heating_degree_hours', 'cooling_degree_hours', 'lag_24h', 'lag_48h', 'lag_168h',
    'rolling_24h_mean', 'rolling_168h_mean']), 'number'
