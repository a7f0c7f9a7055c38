-- Target coverage of hybrid candidates, overall and per source.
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
src AS (SELECT 'all' AS source, user_id, product_id FROM hy
        UNION ALL SELECT 'history', user_id, product_id FROM hy WHERE from_history
        UNION ALL SELECT 'global', user_id, product_id FROM hy WHERE from_global
        UNION ALL SELECT 'department', user_id, product_id FROM hy WHERE from_department),
pu AS (SELECT source, user_id, COUNT(*) AS n, COUNT(t.user_id) AS cov
       FROM src LEFT JOIN t USING (user_id, product_id) GROUP BY 1, 2),
tu AS (SELECT user_id, COUNT(*) AS nt FROM t GROUP BY 1)
SELECT source, CAST(SUM(n) AS BIGINT) AS candidates, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(cov) AS BIGINT) AS covered_targets,
       100.0 * SUM(cov) / (SELECT COUNT(*) FROM t) AS pair_coverage,
       CAST(COUNT(*) FILTER (WHERE cov = nt) AS BIGINT) AS full_customers,
       100.0 * COUNT(*) FILTER (WHERE cov = nt) / (SELECT COUNT(*) FROM tu) AS full_coverage,
       AVG(n) AS avg_candidates, MEDIAN(n) AS median_candidates,
       CAST(MIN(n) AS BIGINT) AS min_candidates, CAST(MAX(n) AS BIGINT) AS max_candidates
FROM pu LEFT JOIN tu USING (user_id) GROUP BY 1
