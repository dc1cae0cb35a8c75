-- uses: alias_holders, feature_kinds
-- One row per term of each usable champion; a model without terms has one row without a feature.
WITH terms AS (
    SELECT model_id, unnest(terms, recursive := true) FROM alias_holders
), unsound AS (
    SELECT model_id FROM terms LEFT JOIN feature_kinds USING (feature)
    WHERE (isfinite(center) AND isfinite(scale) AND isfinite(weight) AND scale <> 0 AND kind IS NOT NULL) IS NOT TRUE
)
SELECT series_id, model_id, intercept, feature, center, scale, weight
FROM alias_holders h ANTI JOIN unsound USING (model_id) LEFT JOIN terms USING (model_id)
WHERE isfinite(intercept) AND h.terms IS NOT NULL
