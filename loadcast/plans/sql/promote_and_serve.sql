-- uses: promoted_holders as alias_holders, score_requests
WITH instances AS (
    SELECT request_id, unnest(range(n_instances))::INT AS position, series_id FROM validate_requests WHERE status = 'ok'
)
SELECT request_id, position, series_id, champion_id AS model_id, coalesce(p.promoted, false) AS promoted,
    CASE WHEN champion_id IS NULL THEN 'no_champion' WHEN prediction IS NULL THEN 'unusable' ELSE 'scored' END AS status,
    prediction
FROM instances LEFT JOIN promote_champion p USING (series_id)
LEFT JOIN score_requests USING (request_id, position, series_id)
