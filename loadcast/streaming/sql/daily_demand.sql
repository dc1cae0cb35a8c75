-- uses: stored_demand
SELECT series_id, period::DATE AS day, count(*) AS n_hours, count(value) AS n_values,
    avg(value) AS mean_value, max(value) AS max_value
FROM stored_demand GROUP BY ALL
