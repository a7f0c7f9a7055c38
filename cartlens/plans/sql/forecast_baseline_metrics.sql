-- Quality of simple baselines on each customer's latest point.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order
           FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
oh AS (SELECT o.*, COUNT(*) AS basket_size, SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS reorder_items,
              SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) * 1.0 / COUNT(*) AS order_reorder_rate
       FROM i JOIN o USING (order_id) GROUP BY ALL),
b AS (SELECT *,
        LEAD(order_id) OVER w AS next_order_id,
        LEAD(days_since_prior_order) OVER w AS next_days_since_prior_order,
        LEAD(basket_size) OVER w AS next_basket_size,
        LEAD(order_reorder_rate) OVER w AS next_reorder_rate,
        COALESCE(LAG(basket_size) OVER w, 0) AS previous_basket_size,
        COALESCE(LAG(order_reorder_rate) OVER w, 0) AS previous_order_reorder_rate,
        COALESCE(AVG(basket_size) OVER e, 0) AS historical_avg_basket_size,
        COALESCE(AVG(order_reorder_rate) OVER e, 0) AS historical_reorder_rate,
        COALESCE(AVG(days_since_prior_order) OVER e, 0) AS historical_avg_days_between_orders,
        SUM(basket_size) OVER e AS previous_total_items,
        SUM(reorder_items) OVER e AS previous_total_reorder_items
      FROM oh
      WINDOW w AS (PARTITION BY user_id ORDER BY order_number),
             e AS (PARTITION BY user_id ORDER BY order_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
p AS (SELECT user_id, order_id AS prediction_order_id, CAST(order_number AS INT) AS prediction_order_number,
        CAST(order_number - 1 AS INT) AS previous_orders, CAST(basket_size AS BIGINT) AS current_basket_size,
        historical_avg_basket_size, CAST(previous_basket_size AS BIGINT) AS previous_basket_size,
        historical_reorder_rate, previous_order_reorder_rate,
        COALESCE(previous_total_reorder_items * 1.0 / NULLIF(previous_total_items, 0), 0) AS cumulative_reorder_rate,
        historical_avg_days_between_orders,
        COALESCE(days_since_prior_order, 0) AS current_order_days_since_prior,
        CAST(previous_total_items AS BIGINT) AS previous_total_items,
        CAST(previous_total_reorder_items AS BIGINT) AS previous_total_reorder_items,
        CAST(order_dow AS INT) AS order_dow, CAST(order_hour_of_day AS INT) AS order_hour_of_day,
        CAST(CASE WHEN next_days_since_prior_order <= 14 THEN 1 ELSE 0 END AS INT) AS next_order_within_horizon,
        next_days_since_prior_order, CAST(next_basket_size AS BIGINT) AS next_basket_size, next_reorder_rate
      FROM b WHERE next_order_id IS NOT NULL),
pts AS (SELECT *,
          AVG(current_basket_size) OVER r AS recent_3_order_basket,
          AVG(previous_order_reorder_rate) OVER r AS recent_3_order_reorder_rate,
          AVG(current_order_days_since_prior) OVER r AS recent_3_order_interval
        FROM p WINDOW r AS (PARTITION BY user_id ORDER BY prediction_order_number
                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
sp AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY prediction_order_number DESC) - 1 AS INT) AS reverse_rank,
              COUNT(*) OVER (PARTITION BY user_id) AS n_points FROM pts),
fin AS (SELECT *, CASE reverse_rank WHEN 0 THEN 'final' WHEN 1 THEN 'selection' ELSE 'train' END AS split
        FROM sp WHERE n_points >= 3),
f AS (SELECT * FROM fin WHERE split = 'final'),
cls AS (SELECT COUNT(*) AS points,
          SUM(CASE WHEN historical_avg_days_between_orders <= 14 AND next_order_within_horizon = 1 THEN 1 ELSE 0 END) AS tp,
          SUM(CASE WHEN historical_avg_days_between_orders <= 14 THEN 1 ELSE 0 END) AS pp,
          SUM(next_order_within_horizon) AS p FROM f),
cm AS (SELECT points, tp * 1.0 / NULLIF(pp, 0) AS precision, tp * 1.0 / NULLIF(p, 0) AS recall FROM cls),
reg AS (SELECT 'next_reorder_rate' AS target, 'historical' AS baseline, next_reorder_rate AS y, historical_reorder_rate AS x FROM f
  UNION ALL SELECT 'next_reorder_rate', 'recent_3', next_reorder_rate, recent_3_order_reorder_rate FROM f
  UNION ALL SELECT 'next_reorder_rate', 'previous', next_reorder_rate, previous_order_reorder_rate FROM f
  UNION ALL SELECT 'next_basket_size', 'historical', next_basket_size, historical_avg_basket_size FROM f
  UNION ALL SELECT 'next_basket_size', 'recent_3', next_basket_size, recent_3_order_basket FROM f
  UNION ALL SELECT 'next_basket_size', 'previous', next_basket_size, previous_basket_size FROM f)
SELECT 'next_order_within_horizon' AS target, 'interval' AS baseline, CAST(points AS BIGINT) AS points,
       precision, recall, 2 * precision * recall / NULLIF(precision + recall, 0) AS f1,
       CAST(NULL AS DOUBLE) AS mae, CAST(NULL AS DOUBLE) AS rmse, CAST(NULL AS DOUBLE) AS r2 FROM cm
UNION ALL
SELECT target, baseline, CAST(COUNT(*) AS BIGINT), NULL, NULL, NULL, AVG(ABS(x - y)), SQRT(AVG((x - y) * (x - y))),
       1 - SUM((x - y) * (x - y)) / NULLIF(SUM(y * y) - SUM(y) * SUM(y) / COUNT(*), 0)
FROM reg GROUP BY 1, 2
