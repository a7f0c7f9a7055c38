-- Do order ids, product ids and product names identify one row?
SELECT 'order_id' AS "check", CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_values,
       CAST(COUNT(*) - COUNT(DISTINCT order_id) AS BIGINT) AS excess FROM shop_orders
UNION ALL
SELECT 'product_id', COUNT(*), COUNT(DISTINCT product_id), COUNT(*) - COUNT(DISTINCT product_id) FROM products
UNION ALL
SELECT 'product_name', COUNT(product_name), COUNT(DISTINCT product_name),
       COUNT(product_name) - COUNT(DISTINCT product_name) FROM products
