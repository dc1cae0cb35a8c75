-- uses: stored_demand, checked_pages, scan_demand_pulls, judged_records
WITH counted AS (
    SELECT * FROM checked_pages WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_offset ORDER BY page_id DESC) = 1
), whole AS (
    SELECT pull_id, total, page_length AS step FROM scan_demand_pulls JOIN counted USING (pull_id)
    WHERE page_offset = 0 AND pages_read = pages_expected
), winners AS (
    SELECT r.series_id, r.respondent, period, value, pull_id
    FROM whole JOIN counted USING (pull_id) JOIN judged_records r USING (page_id)
    WHERE verdict = 'kept' AND (page_offset = 0 OR (page_offset BETWEEN 1 AND total - 1 AND page_offset % step = 0))
    QUALIFY row_number() OVER (
        PARTITION BY r.series_id, period ORDER BY r.pulled_at DESC, pull_id DESC, page_offset DESC, position DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT series_id, respondent, period, value, NULL FROM stored_demand ANTI JOIN winners USING (series_id, period)
