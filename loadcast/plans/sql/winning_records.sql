-- uses: judged_records
SELECT * FROM judged_records WHERE verdict = 'kept'
QUALIFY row_number() OVER (PARTITION BY series_id, period ORDER BY pulled_at DESC, page_id DESC, position DESC) = 1
