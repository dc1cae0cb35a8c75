-- uses: stored_demand
SELECT series_id, period, value AS demand_mwh,
    lag(value, 24) OVER w AS lag_24h, lag(value, 48) OVER w AS lag_48h, lag(value, 168) OVER w AS lag_168h,
    if(count(value) OVER one_day = 24, avg(value) OVER one_day, NULL) AS rolling_24h_mean,
    if(count(value) OVER one_week = 168, avg(value) OVER one_week, NULL) AS rolling_168h_mean
FROM stored_demand
WINDOW w AS (PARTITION BY series_id ORDER BY period),
    one_day AS (w ROWS BETWEEN 47 PRECEDING AND 24 PRECEDING),
    one_week AS (w ROWS BETWEEN 191 PRECEDING AND 24 PRECEDING)
