-- uses: stored_joined, ingest_demand, ingest_weather
SELECT * FROM stored_joined
UNION ALL BY NAME
SELECT 'live' AS state, series_id, period, value AS demand_mwh, temperature_2m, precipitation, rain, snowfall
FROM ingest_demand JOIN load_series USING (series_id) JOIN ingest_weather USING (location_id, period)
