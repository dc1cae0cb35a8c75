-- uses: payload_hours
SELECT payload_id, position, location_id, pulled_at, local_time,
    CASE WHEN fits_summer <> fits_winter THEN if(fits_summer, in_summer, in_winter) END AS period,
    period > pulled_at AS is_forecast, temperature_2m, precipitation, rain, snowfall
FROM payload_hours
