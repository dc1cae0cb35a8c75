-- uses: build_feature_table
SELECT *, demand_mwh + temperature_2m + precipitation + rain + snowfall + lag_24h + lag_48h + rolling_24h_mean
    IS NOT NULL AS usable
FROM build_feature_table WHERE lag_168h IS NOT NULL AND rolling_168h_mean IS NOT NULL
