-- uses: payload_windows, judged_hours
SELECT payload_id, w.location_id, window_start, window_end, count(verdict) AS pulled,
    count(*) FILTER (verdict = 'unresolved') AS unresolved,
    count(*) FILTER (verdict = 'outside_window') AS outside_window,
    count(*) FILTER (verdict = 'forecast') AS forecast,
    count(*) FILTER (verdict = 'kept') AS kept
FROM payload_windows w LEFT JOIN judged_hours USING (payload_id) GROUP BY ALL
