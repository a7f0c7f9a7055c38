-- The 50 customers with at least 10 orders with the highest reorder percent.
WITH o AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
c AS (SELECT o.user_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
             CAST(COUNT(*) AS BIGINT) AS total_items,
             100.0 * AVG(CASE WHEN reordered = 1 THEN 1.0 ELSE 0.0 END) AS reorder_rate
      FROM i JOIN o USING (order_id) GROUP BY 1 HAVING COUNT(DISTINCT order_id) >= 10)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY reorder_rate DESC, user_id) AS INTEGER) AS rank_no,
       user_id, total_orders, total_items, reorder_rate
FROM c ORDER BY rank_no LIMIT 50
