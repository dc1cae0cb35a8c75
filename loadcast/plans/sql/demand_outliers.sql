-- uses: stored_demand
WITH quartiles AS (
    SELECT series_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM stored_demand GROUP BY ALL
)
SELECT series_id, period, value, q1, q3, if(value < q1, 'low', 'high') AS side
FROM stored_demand JOIN quartiles USING (series_id)
WHERE value < q1 - 3 * (q3 - q1) - 1e-6 OR value > q3 + 3 * (q3 - q1) + 1e-6
