-- uses: request_bodies, request_values
WITH faults AS (
    SELECT request_id, coalesce(string_agg(DISTINCT feature, ',' ORDER BY feature) FILTER (x IS NULL), '') AS bad_fields
    FROM request_values GROUP BY ALL
)
SELECT request_id, series_id,
    CASE WHEN instances IS NULL THEN 'bad_body' WHEN bad_fields = '' THEN 'ok' ELSE 'bad_fields' END AS status,
    len(instances)::INT AS n_instances, bad_fields
FROM request_bodies LEFT JOIN faults USING (request_id)
