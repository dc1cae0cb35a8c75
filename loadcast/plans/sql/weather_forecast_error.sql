-- uses: parse_weather_arrays, stored_weather
WITH issued AS (
    SELECT * FROM parse_weather_arrays WHERE is_forecast
    QUALIFY row_number() OVER (PARTITION BY location_id, pulled_at, period ORDER BY payload_id DESC, position DESC) = 1
), errors AS (
    SELECT ceil(date_diff('microsecond', pulled_at, period) / 3600e6)::INT AS lead_hours,
        s.temperature_2m - f.temperature_2m AS temperature_2m, s.precipitation - f.precipitation AS precipitation,
        s.rain - f.rain AS rain, s.snowfall - f.snowfall AS snowfall
    FROM issued f JOIN stored_weather s USING (location_id, period)
)
SELECT variable, lead_hours, count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM errors UNPIVOT (e FOR variable IN (temperature_2m, precipitation, rain, snowfall)) GROUP BY ALL
