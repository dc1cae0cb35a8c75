-- uses: federal_holidays
-- The features of a relation named joined, whose rows form one series per value of series_id and state.
SELECT state, series_id, period, demand_mwh, temperature_2m, precipitation, rain, snowfall,
    hour(clock)::INT AS hour, (isodow(clock) - 1)::INT AS day_of_week, month(clock)::INT AS month,
    day_of_week >= 5 AS is_weekend, clock::DATE IN (SELECT holiday_date FROM federal_holidays) AS is_holiday,
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
    coalesce(rain > 0, false) AS did_rain, coalesce(snowfall > 0, false) AS did_snow,
    if(fahrenheit > 65, 0, 65 - fahrenheit) AS heating_degree_hours,
    if(fahrenheit < 65, 0, fahrenheit - 65) AS cooling_degree_hours,
    lag(demand_mwh, 24) OVER w AS lag_24h, lag(demand_mwh, 48) OVER w AS lag_48h,
    lag(demand_mwh, 168) OVER w AS lag_168h,
    if(count(demand_mwh) OVER one_day = 24, avg(demand_mwh) OVER one_day, NULL) AS rolling_24h_mean,
    if(count(demand_mwh) OVER one_week = 168, avg(demand_mwh) OVER one_week, NULL) AS rolling_168h_mean
FROM (
    SELECT *, (period AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS clock,
        temperature_2m * 9 / 5 + 32 AS fahrenheit
    FROM joined)
WINDOW w AS (PARTITION BY state, series_id ORDER BY period),
    one_day AS (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    one_week AS (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
