WITH documents AS (
    SELECT * REPLACE (pulled_at AT TIME ZONE 'UTC' AS pulled_at), if(json_valid(body), body, NULL)::JSON AS document
    FROM weather_payloads
), listed AS (
    SELECT *, json_extract_string(document, '$.hourly.time[*]') AS times,
        json_extract(document, ['$.hourly.time', '$.hourly.temperature_2m', '$.hourly.precipitation',
            '$.hourly.rain', '$.hourly.snowfall']) AS arrays
    FROM documents
)
SELECT *, CASE
    WHEN body IS NULL THEN 'no_body'
    WHEN document IS NULL THEN 'not_json'
    WHEN len(list_filter(arrays, lambda a: json_type(a) = 'ARRAY')) < 5 THEN 'missing_array'
    WHEN list_unique(list_transform(arrays, lambda a: json_array_length(a))) > 1 THEN 'unequal_arrays'
    WHEN len(times) <> len(list_filter(times, lambda t:
        strftime(try_strptime(t, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = t)) THEN 'bad_time'
    WHEN len(list_filter(flatten(list_transform(arrays[2:], lambda a: json_extract(a, '$[*]'))), lambda v:
        json_type(v) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR isinf(try_cast(v::VARCHAR AS DOUBLE)))) > 0
        THEN 'bad_value'
    END AS reason
FROM listed
