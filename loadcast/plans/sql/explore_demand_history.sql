-- uses: read_demand_csv
SELECT series_id, count(*) AS n_rows, min(period) AS first_period, max(period) AS last_period,
    date_diff('hour', min(period), max(period)) + 1 - count(DISTINCT period) AS missing_hours,
    count(*) - count(value) AS null_values,
    count(*) FILTER (type_name = 'Demand') AS demand_rows, count(*) FILTER (type_name <> 'Demand') AS other_rows,
    avg(value) AS mean_value, max(daily_mean) AS peak_daily_mean
FROM (SELECT *, avg(value) OVER (PARTITION BY series_id, period::DATE) AS daily_mean FROM read_demand_csv)
GROUP BY series_id
