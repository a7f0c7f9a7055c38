-- Candidates from the top 5 aisles of each train customer, 10 products each.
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
pa AS (SELECT p.product_id, p.aisle_id FROM products p JOIN aisles a ON a.aisle_id = p.aisle_id),
uar AS (SELECT user_id, aisle_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY COUNT(*) DESC, aisle_id) AS r
        FROM h JOIN pa USING (product_id) GROUP BY 1, 2),
apr AS (SELECT aisle_id, product_id, ROW_NUMBER() OVER (PARTITION BY aisle_id ORDER BY COUNT(*) DESC, product_id) AS r
        FROM h JOIN pa USING (product_id) GROUP BY 1, 2),
ac AS (SELECT DISTINCT uar.user_id, apr.product_id FROM uar JOIN apr ON apr.aisle_id = uar.aisle_id AND uar.r <= 5 AND apr.r <= 10)
SELECT ac.user_id, ac.product_id, hy.user_id IS NOT NULL AS in_hybrid, t.user_id IS NOT NULL AS is_target
FROM ac LEFT JOIN hy USING (user_id, product_id) LEFT JOIN t USING (user_id, product_id)
