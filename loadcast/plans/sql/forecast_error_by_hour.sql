-- uses: forecast_errors
SELECT family, isodow(clock) >= 6 AS is_weekend, hour(clock)::INT AS hour,
    count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM (SELECT *, (period AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS clock FROM forecast_errors)
JOIN model_versions USING (model_id) GROUP BY ALL
