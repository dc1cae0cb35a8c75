-- uses: checked_payloads
WITH elements AS (
    SELECT payload_id, (generate_subscripts(times, 1) - 1)::INT AS position, location_id, pulled_at,
        unnest(times) AS local_time,
        unnest(try_cast(arrays[2] AS DOUBLE[])) AS temperature_2m,
        unnest(try_cast(arrays[3] AS DOUBLE[])) AS precipitation,
        unnest(try_cast(arrays[4] AS DOUBLE[])) AS rain,
        unnest(try_cast(arrays[5] AS DOUBLE[])) AS snowfall
    FROM checked_payloads WHERE reason IS NULL
)
SELECT *, try_strptime(local_time, '%Y-%m-%dT%H:%M') AS clock,
    clock + INTERVAL 4 HOUR AS in_summer, clock + INTERVAL 5 HOUR AS in_winter,
    (in_summer AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' = clock AS fits_summer,
    (in_winter AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' = clock AS fits_winter
FROM elements
