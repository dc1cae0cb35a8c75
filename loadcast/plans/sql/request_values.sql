-- uses: request_bodies, feature_kinds
WITH sent AS (
    SELECT request_id, (generate_subscripts(instances, 1) - 1)::INT AS position, unnest(instances) AS instance
    FROM request_bodies
), asked AS (
    SELECT *, unnest((SELECT list(k) FROM feature_kinds k), recursive := true) FROM sent
), fields AS (
    SELECT *, instance ->> feature AS spelled, json_type(instance -> feature) IN ('VARCHAR', 'BOOLEAN') AS is_word,
        try_cast(regexp_extract(spelled, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS number
    FROM asked
)
SELECT request_id, position, feature, CASE
    WHEN kind = 'flag' AND is_word AND lower(spelled) IN ('true', 't', 'yes', 'y', 'on', '1') THEN 1
    WHEN kind = 'flag' AND is_word AND lower(spelled) IN ('false', 'f', 'no', 'n', 'off', '0') THEN 0
    WHEN kind = 'flag' AND NOT is_word AND number IN (0, 1) THEN number
    WHEN kind = 'whole' AND number = floor(number) AND number BETWEEN -2147483648 AND 2147483647 THEN number
    WHEN kind = 'number' AND isfinite(number) THEN number
    END AS x
FROM fields
