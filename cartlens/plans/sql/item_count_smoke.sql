-- Headline volumes by eval set.
WITH o AS (SELECT DISTINCT order_id, user_id, eval_set FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id FROM (SELECT order_id, product_id FROM prior_lines
                                                 UNION ALL SELECT order_id, product_id FROM train_lines)),
oi AS (SELECT o.eval_set, i.order_id, i.product_id FROM i JOIN o USING (order_id))
SELECT o.eval_set, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT o.user_id) AS BIGINT) AS customers,
       CAST((SELECT COUNT(*) FROM oi WHERE oi.eval_set = o.eval_set) AS BIGINT) AS items,
       CAST((SELECT COUNT(DISTINCT order_id) FROM oi WHERE oi.eval_set = o.eval_set) AS BIGINT) AS orders_with_items,
       CAST((SELECT COUNT(DISTINCT product_id) FROM oi WHERE oi.eval_set = o.eval_set) AS BIGINT) AS products
FROM o GROUP BY o.eval_set
