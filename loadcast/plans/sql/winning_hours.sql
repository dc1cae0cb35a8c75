-- uses: judged_hours
SELECT location_id, period, temperature_2m, precipitation, rain, snowfall FROM judged_hours WHERE verdict = 'kept'
QUALIFY row_number() OVER (PARTITION BY location_id, period ORDER BY pulled_at DESC, payload_id DESC, position DESC) = 1
