-- uses: read_demand_csv
WITH texts AS (SELECT * REPLACE (period::VARCHAR AS period, (value + 0)::VARCHAR AS value) FROM read_demand_csv)
SELECT file_id, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
    count(DISTINCT [cell]) = 1 AS is_constant
FROM texts UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (period, respondent, respondent_name, type, type_name, value, value_units))
GROUP BY ALL
