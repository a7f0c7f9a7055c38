-- Products bought in at least 3 orders, by the customer's calendar of summed gaps.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number, days_since_prior_order FROM shop_orders),
d AS (SELECT order_id, user_id, SUM(COALESCE(days_since_prior_order, 0))
                                OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS day FROM o),
i AS (SELECT DISTINCT order_id, product_id FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
p AS (SELECT user_id, product_id, COUNT(*) AS purchases, MIN(day) AS first_day, MAX(day) AS last_day
      FROM i JOIN d USING (order_id) GROUP BY 1, 2 HAVING COUNT(*) >= 3),
t AS (SELECT user_id, MAX(day) AS today FROM d GROUP BY 1)
SELECT user_id, product_id, purchases, (last_day - first_day) / (purchases - 1) AS mean_gap_days,
       today - last_day AS days_since_last, today - last_day >= (last_day - first_day) / (purchases - 1) AS is_due
FROM p JOIN t USING (user_id)
