-- uses: build_feature_table, feature_values, champion_terms
WITH complete AS (
    SELECT * FROM feature_values QUALIFY count(x) OVER (PARTITION BY series_id, period) = 22
), spreads AS (
    SELECT series_id, feature, count(*) AS n, avg(x) AS mean, avg(abs(x - own_mean)) AS spread
    FROM (SELECT *, avg(x) OVER (PARTITION BY series_id, feature) AS own_mean FROM complete) GROUP BY ALL
), baselines AS (
    SELECT series_id, model_id, intercept + coalesce(sum(weight * (mean - center) / scale), 0) AS baseline
    FROM champion_terms LEFT JOIN spreads USING (series_id, feature) GROUP BY series_id, model_id, intercept
), slopes AS (
    SELECT series_id, feature, sum(weight / scale) AS total FROM champion_terms GROUP BY ALL
)
SELECT series_id, feature, model_id, n, coalesce(total, 0) AS slope, abs(slope) * spread AS mean_abs_contribution, baseline
FROM spreads JOIN baselines USING (series_id) LEFT JOIN slopes USING (series_id, feature)
