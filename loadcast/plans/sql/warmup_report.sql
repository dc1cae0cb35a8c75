-- uses: build_feature_table, warm_rows
SELECT series_id, count(*) AS rows_before, count(*) - count(usable) AS rows_dropped, count(usable) AS rows_kept,
    count(*) FILTER (NOT usable) AS kept_incomplete, rows_dropped = 168 AS as_expected
FROM build_feature_table LEFT JOIN warm_rows USING (series_id, period) GROUP BY series_id
