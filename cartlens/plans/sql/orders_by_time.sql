-- Orders with items by day of week and by hour.
WITH o AS (SELECT DISTINCT order_id, order_dow, order_hour_of_day FROM shop_orders),
i AS (SELECT DISTINCT order_id FROM (SELECT order_id FROM prior_lines UNION ALL SELECT order_id FROM train_lines)),
oi AS (SELECT o.* FROM o JOIN i USING (order_id)),
t AS (SELECT COUNT(*) AS n FROM oi)
SELECT 'dow' AS dimension, order_dow AS value, CAST(COUNT(*) AS BIGINT) AS orders,
       100.0 * COUNT(*) / (SELECT n FROM t) AS percent FROM oi GROUP BY 2
UNION ALL
SELECT 'hour', order_hour_of_day, COUNT(*), 100.0 * COUNT(*) / (SELECT n FROM t) FROM oi GROUP BY 2
