-- Per (customer, product) purchase history over prior orders.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM shop_orders WHERE eval_set = 'prior'),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines),
h AS (SELECT * FROM i JOIN o USING (order_id)),
last AS (SELECT user_id, MAX(order_number) AS last_order FROM h GROUP BY 1)
SELECT user_id, product_id,
       CAST(COUNT(*) AS BIGINT) AS previous_purchases,
       CAST(SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS BIGINT) AS previous_reorders,
       SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) * 1.0 / COUNT(*) AS customer_product_reorder_rate,
       CAST(MIN(order_number) AS INT) AS first_purchase_order,
       CAST(MAX(order_number) AS INT) AS last_purchase_order,
       AVG(add_to_cart_order) AS avg_cart_position,
       CAST(ANY_VALUE(last_order) - MAX(order_number) AS INT) AS purchase_recency
FROM h JOIN last USING (user_id)
GROUP BY 1, 2
