-- uses: stored_demand
SELECT respondent, month(clock)::INT AS month, isodow(clock) >= 6 AS is_weekend, hour(clock)::INT AS hour,
    count(*) AS n, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, (period AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS clock FROM stored_demand)
WHERE value IS NOT NULL GROUP BY ALL
