-- uses: run_winners, alias_holders as incumbents
SELECT series_id, r.run_id, c.model_id AS challenger_id, c.mape AS challenger_mape,
    i.model_id AS incumbent_id, i.mape AS incumbent_mape,
    c.model_id IS NOT NULL AND coalesce(c.mape < i.mape, true) AS promoted,
    if(promoted, c.model_id, i.model_id) AS champion_id
FROM (SELECT series_id, max(run_id) AS run_id FROM model_versions GROUP BY ALL) r
LEFT JOIN run_winners c USING (series_id, run_id) LEFT JOIN incumbents i USING (series_id)
