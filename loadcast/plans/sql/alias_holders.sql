-- uses: stored_models
SELECT * FROM stored_models WHERE model_alias = 'prod'
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY model_id DESC) = 1
