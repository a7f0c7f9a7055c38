-- Dashboard customer segments, thresholds in percent.
WITH o AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
c AS (SELECT o.user_id, COUNT(DISTINCT order_id) AS n, COUNT(*) AS items,
             100.0 * AVG(CASE WHEN reordered = 1 THEN 1.0 ELSE 0.0 END) AS r
      FROM i JOIN o USING (order_id) GROUP BY 1),
s AS (SELECT *, CASE WHEN n <= 5 AND r < 30 THEN 'Occasional' WHEN n <= 15 AND r >= 50 THEN 'Repeat-Oriented'
                     WHEN n >= 30 AND r >= 65 THEN 'Highly Loyal' WHEN n >= 20 THEN 'Frequent'
                     ELSE 'Regular' END AS segment FROM c)
SELECT segment, CAST(COUNT(*) AS BIGINT) AS customers, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent,
       AVG(n) AS avg_orders, AVG(items) AS avg_items, AVG(r) AS avg_reorder_rate
FROM s GROUP BY 1
