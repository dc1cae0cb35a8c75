-- uses: stored_weather
SELECT location_id, period, coalesce(rain > 0, false) AS did_rain, coalesce(snowfall > 0, false) AS did_snow,
    if(fahrenheit > 65, 0, 65 - fahrenheit) AS heating_degree_hours,
    if(fahrenheit < 65, 0, fahrenheit - 65) AS cooling_degree_hours
FROM (SELECT *, temperature_2m * 9 / 5 + 32 AS fahrenheit FROM stored_weather)
