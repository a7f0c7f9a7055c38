-- Department summary.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
oi AS (SELECT o.user_id, o.order_number, i.* FROM i JOIN o USING (order_id)),
di AS (SELECT oi.*, p.department_id, d.department FROM oi JOIN products p USING (product_id)
       JOIN departments d ON d.department_id = p.department_id)
SELECT department_id, department, CAST(COUNT(*) AS BIGINT) AS items, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS customers, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products,
       100.0 * AVG(CASE WHEN reordered = 1 THEN 1.0 ELSE 0.0 END) AS reorder_rate,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS item_share,
       COUNT(*) * 1.0 / COUNT(DISTINCT user_id) AS items_per_customer,
       COUNT(*) * 1.0 / COUNT(DISTINCT order_id) AS items_per_order
FROM di GROUP BY 1, 2
