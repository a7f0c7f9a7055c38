-- Customer share of prior items per department and product share of its department.
WITH o AS (SELECT DISTINCT order_id, user_id FROM shop_orders WHERE eval_set = 'prior'),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines),
h AS (SELECT o.user_id, i.product_id, p.department_id
      FROM i JOIN o USING (order_id)
      JOIN products p USING (product_id)
      JOIN departments d ON d.department_id = p.department_id),
ud AS (SELECT user_id, department_id, COUNT(*) AS cdp FROM h GROUP BY 1, 2),
u AS (SELECT user_id, COUNT(*) AS total FROM h GROUP BY 1),
pp AS (SELECT product_id, department_id, COUNT(*) AS n FROM h GROUP BY 1, 2),
dd AS (SELECT department_id, COUNT(*) AS n FROM h GROUP BY 1)
SELECT b.user_id, b.product_id, b.department_id,
       CAST(ud.cdp AS BIGINT) AS customer_department_purchases,
       ud.cdp * 1.0 / u.total AS customer_department_share,
       pp.n * 1.0 / dd.n AS product_department_popularity
FROM (SELECT DISTINCT user_id, product_id, department_id FROM h) b
JOIN ud USING (user_id, department_id)
JOIN u USING (user_id)
JOIN pp USING (product_id)
JOIN dd ON dd.department_id = b.department_id
