-- uses: payload_hours
SELECT payload_id, position, location_id, local_time, if(fits_summer, 'repeated', 'skipped') AS kind,
    in_summer AS earlier_period, in_winter AS later_period
FROM payload_hours WHERE fits_summer = fits_winter
