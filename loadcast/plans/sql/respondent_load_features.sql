-- uses: stored_demand
SELECT *, lag(demand_mwh, 24) OVER w AS lag_24h, lag(demand_mwh, 48) OVER w AS lag_48h,
    lag(demand_mwh, 168) OVER w AS lag_168h,
    if(count(demand_mwh) OVER one_day = 24, avg(demand_mwh) OVER one_day, NULL) AS rolling_24h_mean,
    if(count(demand_mwh) OVER one_week = 168, avg(demand_mwh) OVER one_week, NULL) AS rolling_168h_mean
FROM (SELECT respondent, period, count(value) AS n_series, sum(value) AS demand_mwh FROM stored_demand GROUP BY ALL)
WINDOW w AS (PARTITION BY respondent ORDER BY period),
    one_day AS (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    one_week AS (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
