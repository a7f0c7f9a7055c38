-- Purchases, reordered items and reorder percent per department name.
WITH o AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
d AS (SELECT p.product_id, dd.department FROM products p
      LEFT JOIN departments dd ON dd.department_id = p.department_id)
SELECT d.department, CAST(COUNT(*) AS BIGINT) AS purchases,
       CAST(SUM(CASE WHEN i.reordered = 1 THEN 1 ELSE 0 END) AS BIGINT) AS reordered_items,
       100.0 * (CAST(SUM(CASE WHEN i.reordered = 1 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*)) AS reorder_rate
FROM i JOIN o USING (order_id) JOIN d ON d.product_id = i.product_id
GROUP BY d.department
