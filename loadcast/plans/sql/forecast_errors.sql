-- uses: stored_demand
WITH standing AS (
    SELECT * REPLACE (period AT TIME ZONE 'UTC' AS period) FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY model_id, period ORDER BY issued_at DESC) = 1
)
SELECT model_id, period, value AS y, value - prediction AS e
FROM standing JOIN stored_demand USING (series_id, period) WHERE isfinite(prediction) AND value IS NOT NULL
