-- uses: backfill_demand, backfill_weather, winning_records, winning_hours
WITH demand AS (
    SELECT series_id, period, value FROM winning_records
    UNION ALL
    SELECT series_id, period, value FROM backfill_demand ANTI JOIN winning_records USING (series_id, period)
), weather AS (
    SELECT * FROM winning_hours
    UNION ALL
    SELECT * FROM backfill_weather ANTI JOIN winning_hours USING (location_id, period)
)
SELECT 'loaded' AS state, value AS demand_mwh, *
FROM demand JOIN load_series USING (series_id) JOIN weather USING (location_id, period)
