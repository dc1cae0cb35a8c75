-- uses: stored_demand, federal_holidays
SELECT series_id, period, hour(clock)::INT AS hour, (isodow(clock) - 1)::INT AS day_of_week, month(clock)::INT AS month,
    day_of_week >= 5 AS is_weekend, clock::DATE IN (SELECT holiday_date FROM federal_holidays) AS is_holiday,
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos
FROM (SELECT *, (period AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS clock FROM stored_demand)
