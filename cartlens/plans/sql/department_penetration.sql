-- Department penetration and the high-reach low-reorder flag.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
oi AS (SELECT o.user_id, o.order_number, i.* FROM i JOIN o USING (order_id)),
di AS (SELECT oi.*, p.department_id, d.department FROM oi JOIN products p USING (product_id)
       JOIN departments d ON d.department_id = p.department_id)
, t AS (SELECT COUNT(DISTINCT user_id) AS n FROM oi),
s AS (SELECT department_id, department, COUNT(DISTINCT user_id) AS customers,
             100.0 * COUNT(DISTINCT user_id) / (SELECT n FROM t) AS penetration,
             100.0 * AVG(CASE WHEN reordered = 1 THEN 1.0 ELSE 0.0 END) AS reorder_rate
      FROM di GROUP BY 1, 2)
SELECT department_id, department, CAST(customers AS BIGINT) AS customers, penetration, reorder_rate,
       (penetration >= 70 AND reorder_rate < 50) AS high_reach_low_reorder
FROM s
