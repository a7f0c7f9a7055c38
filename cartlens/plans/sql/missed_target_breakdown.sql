-- Target pairs the hybrid candidates miss, by history, top departments, popularity and department.
WITH o AS (SELECT DISTINCT order_id, user_id, eval_set FROM shop_orders),
tc AS (SELECT DISTINCT user_id FROM o WHERE eval_set = 'train'),
allh AS (SELECT o.user_id, i.product_id
         FROM (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines) i
         JOIN o ON o.order_id = i.order_id AND o.eval_set = 'prior'),
h AS (SELECT * FROM allh WHERE user_id IN (SELECT user_id FROM tc)),
pd AS (SELECT p.product_id, p.department_id FROM products p JOIN departments d ON d.department_id = p.department_id),
t AS (SELECT DISTINCT o.user_id, l.product_id FROM train_lines l
      JOIN o ON o.order_id = l.order_id AND o.eval_set = 'train'),
gr AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY n DESC, product_id) AS r
       FROM (SELECT product_id, COUNT(*) AS n FROM h GROUP BY 1)),
udr AS (SELECT user_id, department_id,
               ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY COUNT(*) DESC, department_id) AS r
        FROM h JOIN pd USING (product_id) GROUP BY 1, 2),
dpr AS (SELECT department_id, product_id,
               ROW_NUMBER() OVER (PARTITION BY department_id ORDER BY COUNT(*) DESC, product_id) AS r
        FROM h JOIN pd USING (product_id) GROUP BY 1, 2),
hy AS (SELECT user_id, product_id, bool_or(s = 1) AS from_history, bool_or(s = 2) AS from_global,
              bool_or(s = 3) AS from_department
       FROM (SELECT DISTINCT user_id, product_id, 1 AS s FROM h
             UNION ALL SELECT tc.user_id, gr.product_id, 2 FROM tc CROSS JOIN gr WHERE gr.r <= 100
             UNION ALL SELECT udr.user_id, dpr.product_id, 3 FROM udr
                       JOIN dpr ON dpr.department_id = udr.department_id AND udr.r <= 3 AND dpr.r <= 15)
       GROUP BY 1, 2),
owned AS (SELECT DISTINCT user_id, product_id FROM allh),
pop AS (SELECT product_id, COUNT(*) AS n FROM allh GROUP BY 1),
m AS (
SELECT t.user_id, t.product_id, p.department_id, CAST(COALESCE(pop.n, 0) AS BIGINT) AS prior_purchases,
       CAST(CASE WHEN owned.user_id IS NULL THEN 0 ELSE 1 END AS INT) AS previously_bought,
       COALESCE(udr.r <= 3, FALSE) AS in_top_departments
FROM t LEFT JOIN hy USING (user_id, product_id)
LEFT JOIN products p ON p.product_id = t.product_id
LEFT JOIN pop ON pop.product_id = t.product_id
LEFT JOIN owned ON owned.user_id = t.user_id AND owned.product_id = t.product_id
LEFT JOIN udr ON udr.user_id = t.user_id AND udr.department_id = p.department_id
WHERE hy.user_id IS NULL
),
v AS (SELECT *, 'all' AS dimension, 'all' AS value FROM m
      UNION ALL SELECT *, 'history', CASE previously_bought WHEN 1 THEN 'Previously purchased' ELSE 'New-to-customer' END FROM m
      UNION ALL SELECT *, 'top_departments',
                       CASE WHEN in_top_departments THEN 'Inside' ELSE 'Outside' END || ' top 3 departments' FROM m
      UNION ALL SELECT *, 'popularity',
                       CASE WHEN prior_purchases = 0 THEN '0' WHEN prior_purchases <= 10 THEN '1-10'
                            WHEN prior_purchases <= 50 THEN '11-50' WHEN prior_purchases <= 100 THEN '51-100'
                            WHEN prior_purchases <= 500 THEN '101-500' WHEN prior_purchases <= 1000 THEN '501-1,000'
                            WHEN prior_purchases <= 5000 THEN '1,001-5,000'
                            WHEN prior_purchases <= 10000 THEN '5,001-10,000' ELSE '10,000+' END FROM m
      UNION ALL SELECT *, 'department', COALESCE(CAST(department_id AS VARCHAR), 'unknown') FROM m)
SELECT dimension, value, COUNT(*) AS missed_pairs, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM m) AS share,
       COUNT(DISTINCT user_id) AS customers, COUNT(DISTINCT product_id) AS products,
       AVG(prior_purchases) AS avg_prior_purchases, MEDIAN(prior_purchases) AS median_prior_purchases
FROM v GROUP BY 1, 2
