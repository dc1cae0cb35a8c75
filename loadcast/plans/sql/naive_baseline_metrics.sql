-- uses: chronological_split
WITH errors AS (
    SELECT series_id, demand_mwh AS y, demand_mwh - lag_24h AS e
    FROM warm_rows JOIN chronological_split USING (series_id, period) WHERE split = 'test' AND demand_mwh IS NOT NULL
)
SELECT series_id, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    avg(abs(e) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
    if(min(y) = max(y), (max(abs(e)) = 0)::DOUBLE, 1 - avg(e * e) / var_pop(y)) AS r2
FROM errors GROUP BY ALL
