-- uses: checked_pages, parse_demand_records
WITH counted AS (
    SELECT * FROM checked_pages WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_offset ORDER BY page_id DESC) = 1
), scans AS (
    SELECT pull_id, page_length, try_cast(document ->> '$.response.total' AS BIGINT) AS total FROM counted
    WHERE page_offset = 0 AND page_length > 0 AND regexp_full_match(document ->> '$.response.total', '\d{1,18}')
), scanned AS (
    SELECT pull_id, total, greatest(1, (total + s.page_length - 1) // s.page_length) AS pages_expected,
        count(DISTINCT page_id) AS pages_read, count(period) AS n_records,
        min(period) AS first_period, max(period) AS last_period
    FROM scans s JOIN counted p USING (pull_id) LEFT JOIN parse_demand_records USING (page_id)
    WHERE page_offset = 0 OR (page_offset BETWEEN 1 AND total - 1 AND page_offset % s.page_length = 0)
    GROUP BY ALL
)
SELECT pull_id, total, pages_expected, coalesce(pages_read, 0) AS pages_read, coalesce(n_records, 0) AS n_records,
    first_period, last_period, coalesce(s.pages_read = pages_expected AND s.n_records = total, false) AS complete
FROM (SELECT DISTINCT pull_id FROM demand_pages) LEFT JOIN scanned s USING (pull_id)
