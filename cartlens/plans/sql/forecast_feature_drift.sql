-- Largest gap between the cumulative distributions of each feature in two months in a row.
WITH o AS (SELECT DISTINCT order_id AS prediction_order_id,
                  CAST(date_trunc('month', make_timestamp(epoch_us(loaded_at))) AS DATE) AS month FROM shop_orders),
p AS (SELECT month, COLUMNS(* EXCLUDE (month, user_id, prediction_order_id, prediction_order_number,
                                       next_order_within_horizon, next_days_since_prior_order, next_basket_size,
                                       next_reorder_rate))::DOUBLE
      FROM {prediction_points} JOIN o USING (prediction_order_id)),
long AS (SELECT month, feature, COALESCE(v, 0) AS v FROM p UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE month)))),
m AS (SELECT month, feature, COUNT(*) AS points, AVG(v) AS mean_value FROM long GROUP BY 1, 2),
pairs AS (SELECT a.month, a.feature, a.points, a.mean_value, b.points AS n_before, b.mean_value AS previous_mean
          FROM m a JOIN m b ON b.feature = a.feature AND b.month = a.month - INTERVAL 1 MONTH),
n AS (SELECT month, feature, ROUND(v, 6) AS v, COUNT(*) AS n FROM long GROUP BY 1, 2, 3),
both_months AS (SELECT pairs.month, feature, v, n / points AS d FROM n JOIN pairs USING (month, feature)
         UNION ALL SELECT pairs.month, pairs.feature, v, -n / n_before FROM n
                   JOIN pairs ON pairs.feature = n.feature AND n.month = pairs.month - INTERVAL 1 MONTH),
steps AS (SELECT month, feature, v, SUM(SUM(d)) OVER (PARTITION BY month, feature ORDER BY v) AS gap
          FROM both_months GROUP BY 1, 2, 3)
SELECT month, feature, ANY_VALUE(points) AS points, ANY_VALUE(mean_value) AS mean_value,
       ANY_VALUE(previous_mean) AS previous_mean, MAX(ABS(gap)) AS distance
FROM steps JOIN pairs USING (month, feature) GROUP BY 1, 2
