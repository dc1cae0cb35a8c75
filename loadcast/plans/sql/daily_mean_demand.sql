-- uses: stored_demand
WITH days AS (
    SELECT series_id, unnest(generate_series(min(period)::DATE, max(period)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM stored_demand GROUP BY series_id
)
SELECT series_id, day, count(value) AS n_values, avg(value) AS mean_value
FROM days LEFT JOIN (SELECT *, period::DATE AS day FROM stored_demand) USING (series_id, day) GROUP BY ALL
