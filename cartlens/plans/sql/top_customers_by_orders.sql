-- The 20 customers with the most orders with items.
WITH o AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
c AS (SELECT o.user_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
             CAST(COUNT(*) AS BIGINT) AS total_items,
             CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT order_id) AS avg_items_per_order,
             100.0 * AVG(CASE WHEN reordered = 1 THEN 1.0 ELSE 0.0 END) AS reorder_rate
      FROM i JOIN o USING (order_id) GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_orders DESC, user_id) AS INTEGER) AS rank_no,
       user_id, total_orders, total_items, avg_items_per_order, reorder_rate
FROM c ORDER BY rank_no LIMIT 20
