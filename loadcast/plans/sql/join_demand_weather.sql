-- uses: stored_demand, stored_weather
SELECT series_id, period, respondent, location_id, value AS demand_mwh, temperature_2m, precipitation, rain, snowfall
FROM stored_demand JOIN load_series USING (series_id) JOIN stored_weather USING (location_id, period)
