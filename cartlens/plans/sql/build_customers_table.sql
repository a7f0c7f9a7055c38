-- Customers table: one row per customer with items of prior or train orders.
WITH o AS (SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow,
                  order_hour_of_day, days_since_prior_order FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines))
SELECT o.user_id,
       CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS total_orders,
       CAST(COUNT(*) AS BIGINT) AS total_items,
       COUNT(*) * 1.0 / COUNT(DISTINCT i.order_id) AS avg_items_per_order,
       100.0 * AVG(CASE WHEN i.reordered = 1 THEN 1.0 ELSE 0.0 END) AS reorder_rate,
       AVG(o.days_since_prior_order) AS avg_days_between_orders,
       MAX(o.order_number) AS max_order_number
FROM i JOIN o USING (order_id)
GROUP BY o.user_id
