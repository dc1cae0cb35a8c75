-- uses: warm_rows
SELECT series_id, period,
    CASE WHEN turn <= n_train * 4 // 5 THEN 'tune_train' WHEN turn <= n_train THEN 'tune_val' ELSE 'test' END AS split,
    usable
FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period) AS turn,
        count(*) OVER (PARTITION BY series_id) * 4 // 5 AS n_train
    FROM warm_rows)
