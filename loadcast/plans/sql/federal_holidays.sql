WITH days AS (
    SELECT range::DATE AS d FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 1 DAY)
), fixed AS (
    SELECT d FROM days
    WHERE strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
        OR (strftime(d, '%m-%d') = '06-19' AND year(d) >= 2021)
), weekdays AS (
    SELECT d, strftime(d, '%a of %b') AS kind, (day(d) + 6) // 7 AS nth FROM days
)
SELECT d AS holiday_date, false AS observed FROM fixed
UNION ALL
SELECT if(isodow(d) = 6, d - 1, d + 1), true FROM fixed WHERE isodow(d) >= 6
UNION ALL
SELECT d, false FROM weekdays
WHERE (kind = 'Mon of Jan' AND nth = 3 AND year(d) >= 1986) OR (kind = 'Mon of Feb' AND nth = 3)
    OR (kind = 'Mon of May' AND month(d + 7) = 6) OR (kind = 'Mon of Sep' AND nth = 1)
    OR (kind = 'Mon of Oct' AND nth = 2) OR (kind = 'Thu of Nov' AND nth = 4)
