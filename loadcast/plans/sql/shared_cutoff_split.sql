-- uses: warm_rows
SELECT series_id, period,
    CASE WHEN so_far > n_train THEN 'test' WHEN so_far > n_train * 4 // 5 THEN 'tune_val' ELSE 'tune_train' END AS split,
    usable
FROM (SELECT *, count(*) OVER (ORDER BY period) AS so_far, count(*) OVER () * 4 // 5 AS n_train FROM warm_rows)
