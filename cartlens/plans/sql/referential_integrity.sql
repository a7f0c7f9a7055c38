-- References that point nowhere.
WITH it AS (SELECT order_id, product_id FROM prior_lines UNION ALL SELECT order_id, product_id FROM train_lines)
SELECT 'item_order' AS "check", CAST(COUNT(*) AS BIGINT) AS bad_rows, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS bad_keys
FROM it WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL
SELECT 'item_product', COUNT(*), COUNT(DISTINCT product_id)
FROM it WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'product_aisle', COUNT(*), COUNT(DISTINCT aisle_id)
FROM products WHERE aisle_id NOT IN (SELECT aisle_id FROM aisles)
UNION ALL
SELECT 'product_department', COUNT(*),
       COUNT(DISTINCT department_id) + COALESCE(MAX(CASE WHEN department_id IS NULL THEN 1 ELSE 0 END), 0)
FROM products WHERE department_id IS NULL OR department_id NOT IN (SELECT department_id FROM departments)
UNION ALL
SELECT 'train_order_items', COUNT(*), COUNT(DISTINCT t.order_id)
FROM train_lines t WHERE t.order_id IN (SELECT order_id FROM shop_orders)
  AND t.order_id NOT IN (SELECT order_id FROM shop_orders WHERE eval_set = 'train')
