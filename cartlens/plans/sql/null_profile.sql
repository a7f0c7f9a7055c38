-- NULL count and share of every column of every landed table.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(order_id)) / COUNT(*) AS null_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'user_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(user_id) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(user_id)) / COUNT(*) AS null_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'eval_set' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(eval_set) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(eval_set)) / COUNT(*) AS null_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_number' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(order_number) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(order_number)) / COUNT(*) AS null_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_dow' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(order_dow) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(order_dow)) / COUNT(*) AS null_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_hour_of_day' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(order_hour_of_day) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(order_hour_of_day)) / COUNT(*) AS null_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'days_since_prior_order' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(days_since_prior_order) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(days_since_prior_order)) / COUNT(*) AS null_percent FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'loaded_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(loaded_at) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(loaded_at)) / COUNT(*) AS null_percent FROM shop_orders
UNION ALL
SELECT 'prior_lines' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(order_id)) / COUNT(*) AS null_percent FROM prior_lines
UNION ALL
SELECT 'prior_lines' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(product_id)) / COUNT(*) AS null_percent FROM prior_lines
UNION ALL
SELECT 'prior_lines' AS table_name, 'add_to_cart_order' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(add_to_cart_order) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(add_to_cart_order)) / COUNT(*) AS null_percent FROM prior_lines
UNION ALL
SELECT 'prior_lines' AS table_name, 'reordered' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(reordered) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(reordered)) / COUNT(*) AS null_percent FROM prior_lines
UNION ALL
SELECT 'prior_lines' AS table_name, 'loaded_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(loaded_at) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(loaded_at)) / COUNT(*) AS null_percent FROM prior_lines
UNION ALL
SELECT 'train_lines' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(order_id)) / COUNT(*) AS null_percent FROM train_lines
UNION ALL
SELECT 'train_lines' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(product_id)) / COUNT(*) AS null_percent FROM train_lines
UNION ALL
SELECT 'train_lines' AS table_name, 'add_to_cart_order' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(add_to_cart_order) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(add_to_cart_order)) / COUNT(*) AS null_percent FROM train_lines
UNION ALL
SELECT 'train_lines' AS table_name, 'reordered' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(reordered) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(reordered)) / COUNT(*) AS null_percent FROM train_lines
UNION ALL
SELECT 'train_lines' AS table_name, 'loaded_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(loaded_at) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(loaded_at)) / COUNT(*) AS null_percent FROM train_lines
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(product_id)) / COUNT(*) AS null_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(product_name) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(product_name)) / COUNT(*) AS null_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'aisle_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(aisle_id) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(aisle_id)) / COUNT(*) AS null_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'department_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(department_id) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(department_id)) / COUNT(*) AS null_percent FROM products
UNION ALL
SELECT 'aisles' AS table_name, 'aisle_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(aisle_id) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(aisle_id)) / COUNT(*) AS null_percent FROM aisles
UNION ALL
SELECT 'aisles' AS table_name, 'aisle' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(aisle) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(aisle)) / COUNT(*) AS null_percent FROM aisles
UNION ALL
SELECT 'departments' AS table_name, 'department_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(department_id) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(department_id)) / COUNT(*) AS null_percent FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'department' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(department) AS BIGINT) AS null_count,
       100.0 * (COUNT(*) - COUNT(department)) / COUNT(*) AS null_percent FROM departments
