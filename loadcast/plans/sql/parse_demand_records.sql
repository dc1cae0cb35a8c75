-- uses: checked_pages
WITH records AS (
    SELECT page_id, series_id, pulled_at, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS position
    FROM checked_pages WHERE reason IS NULL
), numbers AS (
    SELECT *, try_cast(regexp_extract(record ->> 'value', '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS x
    FROM records
)
SELECT page_id, position::INT AS position, series_id, pulled_at,
    try_strptime(record ->> 'period', '%Y-%m-%dT%H') AS period,
    record ->> 'respondent' AS respondent, record ->> 'type' AS type, if(isfinite(x), x, NULL) AS value
FROM numbers
