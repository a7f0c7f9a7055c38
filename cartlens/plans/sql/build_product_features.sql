-- Product features: one row per purchased product.
WITH o AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
pf AS (SELECT i.product_id, p.product_name, a.aisle, d.department,
              CAST(COUNT(*) AS BIGINT) AS total_purchases, CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS unique_orders,
              CAST(COUNT(DISTINCT o.user_id) AS BIGINT) AS unique_customers,
              100.0 * AVG(CASE WHEN i.reordered = 1 THEN 1.0 ELSE 0.0 END) AS reorder_rate,
              AVG(i.add_to_cart_order) AS avg_cart_position
       FROM i JOIN o USING (order_id) LEFT JOIN products p ON p.product_id = i.product_id
       LEFT JOIN aisles a ON a.aisle_id = p.aisle_id LEFT JOIN departments d ON d.department_id = p.department_id
       GROUP BY 1, 2, 3, 4)
SELECT * FROM pf
