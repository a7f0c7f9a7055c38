-- Basket size statistics over orders with items.
WITH o AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id FROM (SELECT order_id, product_id FROM prior_lines
                                                 UNION ALL SELECT order_id, product_id FROM train_lines)),
b AS (SELECT o.user_id, o.order_id, COUNT(*) AS basket FROM i JOIN o USING (order_id) GROUP BY 1, 2)
SELECT CAST(COUNT(*) AS BIGINT) AS orders, AVG(basket) AS avg_basket, CAST(MIN(basket) AS BIGINT) AS min_basket,
       CAST(MAX(basket) AS BIGINT) AS max_basket, MEDIAN(basket)::DOUBLE AS median_basket,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS customers,
       COUNT(*) * 1.0 / COUNT(DISTINCT user_id) AS avg_orders_per_customer
FROM b
