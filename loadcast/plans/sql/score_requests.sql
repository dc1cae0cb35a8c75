-- uses: validate_requests, request_values, champion_terms
SELECT request_id, position, series_id, model_id,
    intercept + coalesce(sum(weight * (x - center) / scale), 0) AS prediction
FROM validate_requests JOIN champion_terms t USING (series_id) JOIN request_values v USING (request_id)
WHERE status = 'ok' AND v.feature = coalesce(t.feature, 'hour')
GROUP BY request_id, position, series_id, model_id, intercept
