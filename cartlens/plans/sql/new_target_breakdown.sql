-- Train targets new to the customer: popularity of their products, overall and by department.
WITH o AS (SELECT DISTINCT order_id, user_id, eval_set FROM shop_orders),
h AS (SELECT o.user_id, i.product_id
      FROM (SELECT DISTINCT order_id, product_id FROM prior_lines) i
      JOIN o ON o.order_id = i.order_id AND o.eval_set = 'prior'),
t AS (SELECT DISTINCT o.user_id, l.product_id FROM train_lines l
      JOIN o ON o.order_id = l.order_id AND o.eval_set = 'train'),
pop AS (SELECT product_id, COUNT(*) AS n FROM h GROUP BY 1),
n AS (SELECT t.user_id, t.product_id, COALESCE(CAST(p.department_id AS VARCHAR), 'unknown') AS department,
             COALESCE(pop.n, 0) AS popularity
      FROM t ANTI JOIN h USING (user_id, product_id)
      LEFT JOIN products p ON p.product_id = t.product_id
      LEFT JOIN pop ON pop.product_id = t.product_id),
v AS (SELECT *, 'all' AS dimension, 'all' AS value FROM n
      UNION ALL SELECT *, 'department', department FROM n)
SELECT dimension, value, COUNT(*) AS new_targets, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM n) AS share,
       COUNT(DISTINCT user_id) AS customers, COUNT(DISTINCT product_id) AS products,
       AVG(popularity) AS avg_prior_purchases, MEDIAN(popularity) AS median_prior_purchases,
       MIN(popularity) AS min_prior_purchases, MAX(popularity) AS max_prior_purchases
FROM v GROUP BY 1, 2
