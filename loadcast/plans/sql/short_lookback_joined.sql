-- uses: stored_demand, stored_weather, judged_records, judged_hours
WITH records AS (
    SELECT series_id, period, value FROM judged_records
    WHERE verdict = 'kept' AND period >= date_trunc('hour', pulled_at) - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY series_id, period ORDER BY pulled_at DESC, page_id DESC, position DESC) = 1
), hours AS (
    SELECT location_id, period, temperature_2m, precipitation, rain, snowfall FROM judged_hours
    WHERE verdict = 'kept'
        AND local_time[:10]::DATE >= ((pulled_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York')::DATE - 1
    QUALIFY row_number() OVER (
        PARTITION BY location_id, period ORDER BY pulled_at DESC, payload_id DESC, position DESC) = 1
), demand AS (
    SELECT * FROM records
    UNION ALL
    SELECT series_id, period, value FROM stored_demand ANTI JOIN records USING (series_id, period)
), weather AS (
    SELECT * FROM hours UNION ALL SELECT * FROM stored_weather ANTI JOIN hours USING (location_id, period)
)
SELECT 'live' AS state, value AS demand_mwh, *
FROM demand JOIN load_series USING (series_id) JOIN weather USING (location_id, period)
