-- Basket-size dynamics over windows ending at the current point.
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
d AS (SELECT prediction_order_id,
        AVG(current_basket_size) OVER (w ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS basket_mean_2,
        AVG(current_basket_size) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS basket_mean_10,
        COALESCE(STDDEV_SAMP(current_basket_size) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0) AS basket_std_3,
        COALESCE(STDDEV_SAMP(current_basket_size) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS basket_std_10,
        CAST(MAX(current_basket_size) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
           - MIN(current_basket_size) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS DOUBLE) AS basket_range_10
      FROM pts WINDOW w AS (PARTITION BY user_id ORDER BY prediction_order_number))
SELECT prediction_order_id, basket_mean_2, basket_mean_10, basket_std_3, basket_std_10,
       CASE WHEN basket_mean_10 = 0 THEN 0 ELSE basket_mean_2 / basket_mean_10 END AS basket_ratio_2_10,
       basket_mean_2 - basket_mean_10 AS basket_trend,
       CASE WHEN basket_mean_10 = 0 THEN 0 ELSE basket_std_10 / basket_mean_10 END AS basket_cv_10,
       basket_range_10
FROM d
