-- uses: stored_demand
SELECT series_id, period, ((period AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York')::DATE AS local_date,
    coalesce(local_date IN (SELECT holiday_date FROM own_holidays), false) AS is_holiday
FROM stored_demand
