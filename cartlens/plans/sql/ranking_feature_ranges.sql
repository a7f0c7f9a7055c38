-- Range of each ranking feature, and its mean among bought and not bought candidates.
WITH r AS (SELECT target, COLUMNS(* EXCLUDE (user_id, product_id, target))::DOUBLE FROM {ranking_dataset})
SELECT feature, MIN(v) AS min_value, MAX(v) AS max_value, AVG(v) FILTER (target = 1) AS mean_positive,
       AVG(v) FILTER (target = 0) AS mean_negative
FROM (UNPIVOT r ON COLUMNS(* EXCLUDE target) INTO NAME feature VALUE v) GROUP BY 1
