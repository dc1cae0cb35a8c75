WITH documents AS (
    SELECT DISTINCT request_id, series_id, received_at AT TIME ZONE 'UTC' AS received_at,
        json_extract(if(json_valid(body), body, NULL), '$.instances[*]') AS sent
    FROM scoring_requests
)
SELECT * EXCLUDE (sent),
    if(len(sent) > 0 AND len(sent) = len(list_filter(sent, lambda i: json_type(i) = 'OBJECT')), sent, NULL) AS instances
FROM documents
