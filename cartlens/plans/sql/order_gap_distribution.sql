-- Orders with items by days since the previous order, in weekly bands.
WITH o AS (SELECT DISTINCT order_id, days_since_prior_order AS d FROM shop_orders),
i AS (SELECT DISTINCT order_id FROM (SELECT order_id FROM prior_lines UNION ALL SELECT order_id FROM train_lines)),
g AS (SELECT CASE WHEN d BETWEEN 0 AND 7 THEN '0-7 days' WHEN d BETWEEN 8 AND 14 THEN '8-14 days'
                  WHEN d BETWEEN 15 AND 21 THEN '15-21 days' ELSE '22-30 days' END AS interval_group
      FROM o JOIN i USING (order_id) WHERE d IS NOT NULL)
SELECT interval_group, CAST(COUNT(*) AS BIGINT) AS orders,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM g GROUP BY 1
