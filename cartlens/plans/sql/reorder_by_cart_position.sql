-- Reorder percent of items by cart position band.
WITH i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
           FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines))
SELECT CASE WHEN add_to_cart_order BETWEEN 1 AND 3 THEN '1-3' WHEN add_to_cart_order BETWEEN 4 AND 5 THEN '4-5'
            WHEN add_to_cart_order BETWEEN 6 AND 10 THEN '6-10' WHEN add_to_cart_order BETWEEN 11 AND 20 THEN '11-20'
            ELSE '21+' END AS cart_band,
       CAST(COUNT(*) AS BIGINT) AS items, CAST(SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS BIGINT) AS reordered_items,
       100.0 * SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) / COUNT(*) AS reorder_rate
FROM i GROUP BY 1
