-- uses: stored_demand, stored_weather
SELECT series_id, s.location_id, count(*) AS demand_hours, count(w.period) AS matched_hours,
    count(*) - count(w.period) AS unmatched_hours,
    count(w.period) - count(temperature_2m + precipitation + rain + snowfall) AS incomplete_hours,
    min(d.period) FILTER (w.period IS NULL) AS first_unmatched,
    max(d.period) FILTER (w.period IS NULL) AS last_unmatched
FROM stored_demand d LEFT JOIN load_series s USING (series_id)
LEFT JOIN stored_weather w ON w.location_id = s.location_id AND w.period = d.period
GROUP BY ALL
