-- uses: stored_demand, winning_records
SELECT series_id, period, if(s.respondent IS NULL, 'insert', 'update') AS change,
    s.value AS old_value, w.value AS new_value, page_id, pulled_at
FROM winning_records w LEFT JOIN stored_demand s USING (series_id, period)
WHERE s.respondent IS NULL OR s.value IS DISTINCT FROM w.value
