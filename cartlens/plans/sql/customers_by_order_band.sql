-- Customers by band of their highest order number among orders with items.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM shop_orders),
i AS (SELECT DISTINCT order_id FROM (SELECT order_id FROM prior_lines UNION ALL SELECT order_id FROM train_lines)),
u AS (SELECT o.user_id, MAX(o.order_number) AS top FROM o JOIN i USING (order_id) GROUP BY 1),
b AS (SELECT CASE WHEN top <= 5 THEN '1-5' WHEN top <= 10 THEN '6-10' WHEN top <= 20 THEN '11-20'
                  WHEN top <= 30 THEN '21-30' ELSE '31+' END AS order_band FROM u)
SELECT order_band, CAST(COUNT(*) AS BIGINT) AS customers,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM b GROUP BY 1
