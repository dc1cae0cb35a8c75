WITH documents AS (
    SELECT * REPLACE (pulled_at AT TIME ZONE 'UTC' AS pulled_at), if(json_valid(body), body, NULL)::JSON AS document
    FROM demand_pages
), listed AS (
    SELECT *, json_extract(document, '$.response.data[*]') AS records FROM documents
)
SELECT *, CASE
    WHEN body IS NULL THEN 'no_body'
    WHEN document IS NULL THEN 'not_json'
    WHEN json_type(document, '$.response.data') IS DISTINCT FROM 'ARRAY' THEN 'missing_array'
    WHEN len(records) <> len(list_filter(records, lambda r:
        strftime(try_strptime(r ->> 'period', '%Y-%m-%dT%H'), '%Y-%m-%dT%H') = (r ->> 'period'))) THEN 'bad_time'
    END AS reason
FROM listed
