-- Customers table with the band of each customer's order count.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number, days_since_prior_order FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
c AS (SELECT o.user_id,
       CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS total_orders,
       CAST(COUNT(*) AS BIGINT) AS total_items,
       COUNT(*) * 1.0 / COUNT(DISTINCT i.order_id) AS avg_items_per_order,
       100.0 * AVG(CASE WHEN i.reordered = 1 THEN 1.0 ELSE 0.0 END) AS reorder_rate,
       AVG(o.days_since_prior_order) AS avg_days_between_orders,
       MAX(o.order_number) AS max_order_number
      FROM i JOIN o USING (order_id) GROUP BY o.user_id)
SELECT *, CASE WHEN total_orders <= 5 THEN '1-5' WHEN total_orders <= 10 THEN '6-10'
               WHEN total_orders <= 20 THEN '11-20' WHEN total_orders <= 30 THEN '21-30'
               ELSE '31+' END AS order_band
FROM c
