-- uses: forecast_errors
SELECT model_id, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    avg(abs(e) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
    if(min(y) = max(y), (max(abs(e)) = 0)::DOUBLE, 1 - avg(e * e) / var_pop(y)) AS r2
FROM forecast_errors GROUP BY ALL
