-- Customers by order count with order-number range and possible targets.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM shop_orders),
u AS (SELECT user_id, COUNT(*) AS n, MIN(order_number) AS lo, MAX(order_number) AS hi,
             COUNT(*) FILTER (WHERE order_number >= 2) AS el FROM o GROUP BY 1)
SELECT CAST(n AS BIGINT) AS order_count, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(n * COUNT(*) AS BIGINT) AS orders, MIN(lo) AS min_order_number, MAX(hi) AS max_order_number,
       CAST(SUM(el) AS BIGINT) AS eligible_targets
FROM u GROUP BY n
