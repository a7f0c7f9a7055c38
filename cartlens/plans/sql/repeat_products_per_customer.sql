-- Customer-product pairs bought at least twice, with product demand.
WITH o AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
oi AS (SELECT o.user_id, i.* FROM i JOIN o USING (order_id)),
cp AS (SELECT user_id, product_id, COUNT(*) AS n, AVG(CASE WHEN reordered = 1 THEN 1.0 ELSE 0.0 END) AS r
       FROM oi GROUP BY 1, 2),
pd AS (SELECT product_id, COUNT(*) AS c, COUNT(DISTINCT user_id) AS u FROM oi GROUP BY 1)
SELECT cp.user_id, cp.product_id, CAST(n AS BIGINT) AS previous_purchases, r AS customer_product_reorder_rate,
       CAST(c AS BIGINT) AS product_purchase_count, CAST(u AS BIGINT) AS product_unique_customers
FROM cp JOIN pd USING (product_id) WHERE n >= 2
