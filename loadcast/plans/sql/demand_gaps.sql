-- uses: stored_demand
WITH whole AS (
    SELECT * FROM stored_demand WHERE period = date_trunc('hour', period)
), hours AS (
    SELECT series_id, unnest(generate_series(min(period), max(period), INTERVAL 1 HOUR)) AS period
    FROM whole GROUP BY series_id
), runs AS (
    SELECT *, count(value) OVER (PARTITION BY series_id ORDER BY period) AS run
    FROM hours LEFT JOIN whole USING (series_id, period)
)
SELECT series_id, min(period) AS gap_start, max(period) AS gap_end, count(*) AS n_hours,
    count(*) - count(respondent) AS n_absent, count(respondent) AS n_null
FROM runs WHERE value IS NULL GROUP BY series_id, run
