-- uses: features_of_joined
-- One row per feature row and feature.
SELECT * FROM (
    SELECT state, series_id, period, demand_mwh, COLUMNS(* EXCLUDE (state, series_id, period, demand_mwh))::DOUBLE
    FROM features_of_joined)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (state, series_id, period, demand_mwh))))
