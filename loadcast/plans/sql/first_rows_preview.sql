-- uses: warm_rows
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY period) - 1)::INT AS position,
    * EXCLUDE (series_id, usable)
FROM warm_rows QUALIFY position < 5
