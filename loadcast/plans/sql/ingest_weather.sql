-- uses: stored_weather, winning_hours
SELECT * FROM winning_hours
UNION ALL
SELECT * FROM stored_weather ANTI JOIN winning_hours USING (location_id, period)
