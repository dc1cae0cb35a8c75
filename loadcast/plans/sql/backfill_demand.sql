-- uses: stored_demand, read_demand_csv
WITH winners AS (
    SELECT series_id, respondent, period, value FROM read_demand_csv JOIN demand_exports USING (file_id, series_id)
    WHERE type = 'D' AND period >= TIMESTAMP '2024-11-01' AND period < TIMESTAMP '2025-11-01'
    QUALIFY row_number() OVER (PARTITION BY series_id, period
        ORDER BY exported_at DESC, file_id DESC, value DESC NULLS LAST, respondent DESC NULLS LAST) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM stored_demand ANTI JOIN winners USING (series_id, period)
