-- uses: build_feature_table, feature_values
WITH pairs AS (
    SELECT series_id, feature, x + 0 * demand_mwh AS x, demand_mwh + 0 * x AS y FROM feature_values
)
SELECT series_id, feature, count(x) AS n,
    CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL
