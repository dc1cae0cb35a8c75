-- uses: checked_pages
WITH runs AS (
    SELECT DISTINCT series_id, date_trunc('hour', pulled_at) AS last_run FROM checked_pages WHERE reason IS NULL
), paired AS (
    SELECT *, lead(last_run) OVER (PARTITION BY series_id ORDER BY last_run) AS next_run,
        date_diff('hour', last_run, next_run) AS apart
    FROM runs
)
SELECT series_id, last_run, next_run, apart - 1 AS missed_runs, greatest(apart - 49, 0) AS lost_hours,
    lost_hours = 0 AS healed
FROM paired WHERE apart > 1
