-- uses: checked_pages, judged_records
SELECT page_id, p.series_id,
    strftime(p.pulled_at - INTERVAL 48 HOUR, '%Y-%m-%dT%H') AS window_start,
    strftime(p.pulled_at, '%Y-%m-%dT%H') AS window_end,
    count(verdict) AS pulled,
    count(*) FILTER (verdict = 'off_facet') AS off_facet,
    count(*) FILTER (verdict = 'too_old') AS too_old,
    count(*) FILTER (verdict = 'too_new') AS too_new,
    count(*) FILTER (verdict = 'kept') AS kept,
    count(*) FILTER (verdict = 'kept' AND value IS NULL) AS kept_null
FROM checked_pages p LEFT JOIN judged_records USING (page_id) WHERE reason IS NULL GROUP BY ALL
