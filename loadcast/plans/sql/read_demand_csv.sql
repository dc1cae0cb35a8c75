WITH lines AS (
    SELECT file_id, series_id, unnest(regexp_split_to_array(body, '\r?\n')[2:]) || ',' AS line FROM demand_exports
), split AS (
    SELECT file_id, series_id,
        list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')) AS f,
        try_cast(regexp_extract(f[6], '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS x
    FROM lines WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",]*),){7}')
)
SELECT file_id, series_id, try_strptime(f[1], '%Y-%m-%dT%H') AS period, f[2] AS respondent, f[3] AS respondent_name,
    f[4] AS type, f[5] AS type_name, if(isfinite(x), x, NULL) AS value, f[7] AS value_units
FROM split WHERE strftime(period, '%Y-%m-%dT%H') = f[1]
