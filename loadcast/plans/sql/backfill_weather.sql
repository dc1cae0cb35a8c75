-- uses: stored_weather, expand_weather_grids
WITH winners AS (
    SELECT location_id, period, temperature_2m, precipitation, rain, snowfall
    FROM expand_weather_grids
    JOIN (SELECT grid_id, pulled_at AT TIME ZONE 'UTC' AS pulled_at FROM weather_grids) USING (grid_id)
    WHERE period = date_trunc('hour', period) AND period <= pulled_at
        AND period >= TIMESTAMP '2024-11-01' AND period < TIMESTAMP '2025-11-01'
    QUALIFY row_number() OVER (PARTITION BY location_id, period ORDER BY pulled_at DESC, grid_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM stored_weather ANTI JOIN winners USING (location_id, period)
