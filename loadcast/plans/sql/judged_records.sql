-- uses: parse_demand_records
SELECT r.*, CASE
    WHEN r.type IS DISTINCT FROM 'D' OR r.respondent IS DISTINCT FROM p.respondent THEN 'off_facet'
    WHEN r.period < date_trunc('hour', r.pulled_at) - INTERVAL 48 HOUR THEN 'too_old'
    WHEN r.period > date_trunc('hour', r.pulled_at) THEN 'too_new'
    ELSE 'kept' END AS verdict
FROM parse_demand_records r JOIN demand_pages p USING (page_id)
