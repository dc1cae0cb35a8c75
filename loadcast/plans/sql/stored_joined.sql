-- uses: join_demand_weather
SELECT 'stored' AS state, * FROM join_demand_weather
