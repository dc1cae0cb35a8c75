WITH sized AS (
    SELECT *, greatest((end_s - start_s + step_s - 1) // step_s, 0) AS n_points,
        if(timezone IN (SELECT name FROM pg_timezone_names()), timezone, NULL) AS known_zone
    FROM weather_grids WHERE step_s > 0 AND start_s IS NOT NULL AND end_s IS NOT NULL
), points AS (
    SELECT grid_id, location_id, start_s, step_s, known_zone, unnest(range(n_points)) AS position,
        unnest(temperature_2m) AS t, unnest(precipitation) AS p, unnest(rain) AS r, unnest(snowfall) AS s
    FROM sized
    WHERE len(temperature_2m) = n_points AND len(precipitation) = n_points
        AND len(rain) = n_points AND len(snowfall) = n_points
)
SELECT grid_id, position::INT AS position, location_id,
    to_timestamp(start_s + position * step_s) AT TIME ZONE 'UTC' AS period,
    strftime(to_timestamp(start_s + position * step_s) AT TIME ZONE known_zone, '%Y-%m-%dT%H:%M') AS local_time,
    if(isfinite(t), t, NULL) AS temperature_2m, if(isfinite(p), p, NULL) AS precipitation,
    if(isfinite(r), r, NULL) AS rain, if(isfinite(s), s, NULL) AS snowfall
FROM points
