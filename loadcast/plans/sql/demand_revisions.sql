-- uses: judged_records
WITH ordered AS (
    SELECT *, row_number() OVER pulls AS turn, turn > 1 AND value IS DISTINCT FROM lag(value) OVER pulls AS changed
    FROM judged_records WHERE verdict = 'kept'
    WINDOW pulls AS (PARTITION BY series_id, period ORDER BY pulled_at, page_id, position)
)
SELECT series_id, period, count(*) AS n_readings, count(*) FILTER (changed) AS n_changes,
    first(value ORDER BY turn) AS first_value, last(value ORDER BY turn) AS last_value,
    min(pulled_at) AS first_pulled_at, max(pulled_at) FILTER (changed OR turn = 1) AS settled_at
FROM ordered GROUP BY ALL
