-- uses: warm_rows, feature_values, champion_terms, parse_weather_arrays
WITH outlook AS (
    SELECT location_id, period, temperature_2m, precipitation, rain, snowfall,
        (rain > 0)::DOUBLE AS did_rain, (snowfall > 0)::DOUBLE AS did_snow,
        greatest(33 - temperature_2m * 9 / 5, 0) AS heating_degree_hours,
        greatest(temperature_2m * 9 / 5 - 33, 0) AS cooling_degree_hours
    FROM parse_weather_arrays WHERE is_forecast AND temperature_2m + precipitation + rain + snowfall IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, period ORDER BY pulled_at, payload_id DESC, position DESC) = 1
), outlook_values AS (
    SELECT * FROM outlook UNPIVOT (expected FOR feature IN (COLUMNS(* EXCLUDE (location_id, period))))
), hours AS (
    SELECT series_id, location_id, period
    FROM warm_rows JOIN load_series USING (series_id) SEMI JOIN outlook USING (location_id, period) WHERE usable
), predictions AS (
    SELECT series_id, model_id, demand_mwh AS y,
        intercept + coalesce(sum(weight * (x - center) / scale), 0) AS observed,
        intercept + coalesce(sum(weight * (coalesce(expected, x) - center) / scale), 0) AS forecast
    FROM hours JOIN feature_values v USING (series_id, period)
    LEFT JOIN outlook_values USING (location_id, period, feature) JOIN champion_terms t USING (series_id)
    WHERE v.feature = coalesce(t.feature, 'hour')
    GROUP BY series_id, period, model_id, y, intercept
)
SELECT series_id, model_id, count(*) AS n,
    avg(abs(y - observed) / greatest(abs(y), 2.220446049250313e-16)) AS observed_weather_mape,
    avg(abs(y - forecast) / greatest(abs(y), 2.220446049250313e-16)) AS forecast_weather_mape,
    avg(abs(forecast - observed)) AS mean_shift
FROM predictions GROUP BY ALL
