-- uses: stored_demand, winning_records
SELECT series_id, respondent, period, value FROM winning_records
UNION ALL
SELECT series_id, respondent, period, value FROM stored_demand ANTI JOIN winning_records USING (series_id, period)
