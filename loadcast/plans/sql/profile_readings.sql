-- uses: stored_demand, stored_weather
WITH cells AS (
    SELECT 'value' AS column_name, value AS x FROM stored_demand
    UNION ALL
    SELECT column_name, x FROM stored_weather
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (temperature_2m, precipitation, rain, snowfall))
)
SELECT column_name, count(x) AS n, count(*) - count(x) AS n_null, count(DISTINCT x + 0) AS n_distinct,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS stddev,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
FROM cells GROUP BY ALL
