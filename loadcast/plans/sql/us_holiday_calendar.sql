-- uses: federal_holidays
WITH years AS (SELECT year(period AT TIME ZONE 'America/New_York') AS y FROM demand_hourly)
SELECT * FROM federal_holidays WHERE year(holiday_date) BETWEEN (SELECT min(y) FROM years) AND (SELECT max(y) FROM years)
