-- uses: checked_payloads
WITH days AS (
    SELECT *, date_trunc('day', (pulled_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York')::TIMESTAMP AS today
    FROM checked_payloads WHERE reason IS NULL
)
SELECT payload_id, location_id,
    ((today - INTERVAL 2 DAY) AT TIME ZONE 'America/New_York') AT TIME ZONE 'UTC' AS window_start,
    ((today + INTERVAL 1 DAY) AT TIME ZONE 'America/New_York') AT TIME ZONE 'UTC' AS window_end
FROM days
