-- uses: score_requests, request_bodies
SELECT request_id, position, series_id, received_at, model_id, prediction
FROM score_requests JOIN request_bodies USING (request_id, series_id)
