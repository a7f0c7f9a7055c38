-- Repeated item rows per item table.
SELECT 'prior_lines' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(DISTINCT (order_id, product_id, add_to_cart_order, reordered)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - COUNT(DISTINCT (order_id, product_id, add_to_cart_order, reordered)) AS BIGINT) AS duplicate_rows,
       CAST(COUNT(*) - COUNT(DISTINCT (order_id, product_id)) AS BIGINT) AS duplicate_pairs
FROM prior_lines
UNION ALL
SELECT 'train_lines', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(DISTINCT (order_id, product_id, add_to_cart_order, reordered)) AS BIGINT),
       CAST(COUNT(*) - COUNT(DISTINCT (order_id, product_id, add_to_cart_order, reordered)) AS BIGINT),
       CAST(COUNT(*) - COUNT(DISTINCT (order_id, product_id)) AS BIGINT)
FROM train_lines
