-- uses: daily_mean_demand
SELECT series_id, if(peak_mean IS NULL, NULL, day) AS peak_day, peak_mean, n_values
FROM (SELECT *, max(mean_value) OVER (PARTITION BY series_id) AS peak_mean FROM daily_mean_demand)
WHERE peak_mean IS NULL OR mean_value >= peak_mean - 1e-6
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY day) = 1
