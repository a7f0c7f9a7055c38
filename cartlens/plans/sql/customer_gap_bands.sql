-- Customers by band of their item-weighted average order gap.
WITH o AS (SELECT DISTINCT order_id, user_id, days_since_prior_order FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
c AS (SELECT o.user_id, COUNT(DISTINCT order_id) AS total_orders,
             100.0 * AVG(CASE WHEN reordered = 1 THEN 1.0 ELSE 0.0 END) AS reorder_rate,
             AVG(days_since_prior_order) AS g
      FROM i JOIN o USING (order_id) GROUP BY 1)
SELECT CASE WHEN g <= 7 THEN '0-7 days' WHEN g <= 14 THEN '8-14 days' WHEN g <= 21 THEN '15-21 days'
            WHEN g <= 30 THEN '22-30 days' ELSE '30+ days' END AS gap_band,
       CAST(COUNT(*) AS BIGINT) AS customers, AVG(total_orders) AS avg_orders,
       AVG(reorder_rate) AS avg_reorder_rate
FROM c GROUP BY 1
