-- uses: parse_weather_arrays, payload_windows
SELECT h.*, CASE
    WHEN period IS NULL THEN 'unresolved'
    WHEN period < window_start OR period >= window_end THEN 'outside_window'
    WHEN is_forecast THEN 'forecast'
    ELSE 'kept' END AS verdict
FROM parse_weather_arrays h JOIN payload_windows USING (payload_id)
