-- Basket size and reorder percent per customer order band.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
ob AS (SELECT o.user_id, o.order_id, o.order_number, COUNT(*) AS basket,
              SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS re
       FROM i JOIN o USING (order_id) GROUP BY 1, 2, 3),
u AS (SELECT user_id, MAX(order_number) AS top FROM ob GROUP BY 1),
ub AS (SELECT user_id, CASE WHEN top <= 5 THEN '1-5' WHEN top <= 10 THEN '6-10' WHEN top <= 20 THEN '11-20'
                  WHEN top <= 30 THEN '21-30' ELSE '31+' END AS order_band FROM u)
SELECT order_band, CAST(COUNT(DISTINCT ob.user_id) AS BIGINT) AS customers,
       CAST(COUNT(*) AS BIGINT) AS orders, AVG(basket) AS avg_basket_size,
       100.0 * SUM(re) / SUM(basket) AS reorder_rate
FROM ob JOIN ub USING (user_id) GROUP BY 1
