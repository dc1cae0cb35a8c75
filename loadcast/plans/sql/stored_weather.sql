SELECT DISTINCT location_id, period AT TIME ZONE 'UTC' AS period,
    if(isfinite(temperature_2m), temperature_2m, NULL) AS temperature_2m,
    if(isfinite(precipitation), precipitation, NULL) AS precipitation,
    if(isfinite(rain), rain, NULL) AS rain,
    if(isfinite(snowfall), snowfall, NULL) AS snowfall
FROM weather_hourly
