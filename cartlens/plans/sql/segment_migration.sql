-- Customers per month, by segment at the end of the month before and of this one.
WITH o AS (SELECT DISTINCT order_id, user_id,
                  CAST(date_trunc('month', make_timestamp(epoch_us(loaded_at))) AS DATE) AS month FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
x AS (SELECT user_id, month, order_id, reordered FROM i JOIN o USING (order_id)),
months AS (SELECT CAST(UNNEST(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM x),
totals AS (SELECT m.month, x.user_id, COUNT(DISTINCT x.order_id) AS n,
                  100.0 * AVG(CASE WHEN x.reordered = 1 THEN 1.0 ELSE 0.0 END) AS r
           FROM months m JOIN x ON x.month <= m.month GROUP BY 1, 2),
s AS (SELECT month, user_id, CASE WHEN n >= 20 AND r >= 60 THEN 'Highly Loyal' WHEN n >= 20 THEN 'Frequent'
                                  WHEN n < 10 AND r >= 50 THEN 'Repeat-Oriented' WHEN n < 10 THEN 'Occasional'
                                  ELSE 'Regular' END AS segment FROM totals),
moves AS (SELECT a.month, COALESCE(b.segment, 'New') AS segment_before, a.segment AS segment_after
          FROM s a LEFT JOIN s b ON b.user_id = a.user_id AND b.month = a.month - INTERVAL 1 MONTH)
SELECT month, segment_before, segment_after, COUNT(*) AS customers,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY month, segment_before) AS share
FROM moves GROUP BY 1, 2, 3
