-- Distinct products per customer: count, mean, median, max, min.
WITH o AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id FROM (SELECT order_id, product_id FROM prior_lines
                                                 UNION ALL SELECT order_id, product_id FROM train_lines)),
u AS (SELECT o.user_id, COUNT(DISTINCT product_id) AS p FROM i JOIN o USING (order_id) GROUP BY 1)
SELECT CAST(COUNT(*) AS BIGINT) AS customers, AVG(p) AS avg_products, MEDIAN(p)::DOUBLE AS median_products,
       CAST(MAX(p) AS BIGINT) AS max_products, CAST(MIN(p) AS BIGINT) AS min_products
FROM u
