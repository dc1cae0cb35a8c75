-- uses: stored_demand
SELECT d.series_id, d.period, d.value AS demand_mwh, a.value AS lag_24h, b.value AS lag_48h, c.value AS lag_168h,
    if(count(d.value) OVER one_day = 24, avg(d.value) OVER one_day, NULL) AS rolling_24h_mean,
    if(count(d.value) OVER one_week = 168, avg(d.value) OVER one_week, NULL) AS rolling_168h_mean
FROM stored_demand d
LEFT JOIN stored_demand a ON a.series_id = d.series_id AND a.period = d.period - INTERVAL 24 HOUR
LEFT JOIN stored_demand b ON b.series_id = d.series_id AND b.period = d.period - INTERVAL 48 HOUR
LEFT JOIN stored_demand c ON c.series_id = d.series_id AND c.period = d.period - INTERVAL 168 HOUR
WHERE d.period = date_trunc('hour', d.period)
WINDOW w AS (PARTITION BY d.series_id ORDER BY d.period),
    one_day AS (w RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING),
    one_week AS (w RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
