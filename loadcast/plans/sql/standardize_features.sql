-- uses: chronological_split, feature_values
WITH scored AS (
    SELECT series_id, period, split, demand_mwh, feature, x,
        avg(x) FILTER (split <> 'test') OVER own AS center, stddev_pop(x) FILTER (split <> 'test') OVER own AS spread
    FROM feature_values JOIN chronological_split USING (series_id, period) WHERE usable
    WINDOW own AS (PARTITION BY series_id, feature)
)
SELECT * FROM (
    SELECT series_id, period, split, demand_mwh, feature, (x - center) / if(spread < 1e-9, 1, spread) AS z
    FROM scored WHERE center IS NOT NULL)
PIVOT (first(z) FOR feature IN (
    temperature_2m, precipitation, rain, snowfall, hour, day_of_week, month, is_weekend, is_holiday,
    hour_sin, hour_cos, day_of_week_sin, day_of_week_cos, did_rain, did_snow, heating_degree_hours,
    cooling_degree_hours, lag_24h, lag_48h, lag_168h, rolling_24h_mean, rolling_168h_mean))
