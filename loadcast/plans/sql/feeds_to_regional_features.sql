-- uses: short_lookback_joined as joined, features_of_joined
WITH zones AS (
    SELECT location_id, timezone FROM weather_grids
    WHERE timezone IN (SELECT name FROM pg_timezone_names() WHERE name = 'UTC' OR name LIKE '%/%')
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY pulled_at DESC, grid_id DESC) = 1
), placed AS (
    SELECT series_id, period, coalesce(timezone, 'America/New_York') AS time_zone, f.* EXCLUDE (state, series_id, period),
        (period AT TIME ZONE 'UTC') AT TIME ZONE time_zone AS clock, temperature_2m * 9 / 5 + 32 AS fahrenheit
    FROM features_of_joined f JOIN load_series USING (series_id) LEFT JOIN zones USING (location_id)
)
SELECT * EXCLUDE (clock, fahrenheit) REPLACE (
    hour(clock)::INT AS hour, (isodow(clock) - 1)::INT AS day_of_week, month(clock)::INT AS month,
    isodow(clock) >= 6 AS is_weekend, clock::DATE IN (SELECT holiday_date FROM federal_holidays) AS is_holiday,
    sin(2 * pi() * hour(clock) / 24) AS hour_sin, cos(2 * pi() * hour(clock) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(clock) - 1) / 7) AS day_of_week_sin,
    cos(2 * pi() * (isodow(clock) - 1) / 7) AS day_of_week_cos,
    if(fahrenheit > 60, 0, 60 - fahrenheit) AS heating_degree_hours,
    if(fahrenheit < 60, 0, fahrenheit - 60) AS cooling_degree_hours)
FROM placed
