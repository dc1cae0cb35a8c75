-- uses: stored_models, promote_champion
SELECT * FROM stored_models WHERE model_id IN (SELECT champion_id FROM promote_champion)
