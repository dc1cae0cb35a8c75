-- uses: read_demand_csv
SELECT column_name, category, count(*) AS n
FROM read_demand_csv UNPIVOT (category FOR column_name IN (respondent, respondent_name, type, type_name, value_units))
GROUP BY ALL
