-- Customer-level 80/20 split of the ranking rows by a portable hash.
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
po AS (SELECT DISTINCT order_id, user_id, order_number, days_since_prior_order FROM shop_orders
       WHERE eval_set = 'prior'),
pi AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines),
ph AS (SELECT * FROM pi JOIN po USING (order_id)),
th AS (SELECT * FROM ph WHERE user_id IN (SELECT user_id FROM tc)),
lastp AS (SELECT user_id, MAX(order_number) AS last_order FROM th GROUP BY 1),
cp AS (SELECT user_id, product_id, COUNT(*) AS previous_purchases,
              SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS previous_reorders,
              SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) * 1.0 / COUNT(*) AS customer_product_reorder_rate,
              MIN(order_number) AS first_purchase_order, MAX(order_number) AS last_purchase_order,
              ANY_VALUE(last_order) - MAX(order_number) AS purchase_recency,
              AVG(add_to_cart_order) AS avg_cart_position
       FROM th JOIN lastp USING (user_id) GROUP BY 1, 2),
per_order AS (SELECT user_id, order_id, ANY_VALUE(days_since_prior_order) AS gap, COUNT(*) AS n,
                     SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS r FROM th GROUP BY 1, 2),
cu AS (SELECT user_id, COUNT(*) AS previous_orders, SUM(n * n) * 1.0 / SUM(n) AS avg_basket_size,
              COALESCE(SUM(gap * n) / SUM(CASE WHEN gap IS NOT NULL THEN n END), 0.0) AS avg_days_between_orders,
              SUM(r) * 1.0 / SUM(n) AS customer_reorder_rate FROM per_order GROUP BY 1),
pr AS (SELECT product_id, COUNT(*) AS product_purchase_count, COUNT(DISTINCT user_id) AS product_unique_customers,
              SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) * 1.0 / COUNT(*) AS product_reorder_rate
       FROM th GROUP BY 1),
dh AS (SELECT ph.user_id, ph.product_id, pd.department_id FROM ph JOIN pd USING (product_id)),
ud AS (SELECT user_id, department_id, COUNT(*) AS cdp FROM dh GROUP BY 1, 2),
ut AS (SELECT user_id, COUNT(*) AS total FROM dh GROUP BY 1),
ppd AS (SELECT product_id, department_id, COUNT(*) AS n FROM dh GROUP BY 1, 2),
dd AS (SELECT department_id, COUNT(*) AS n FROM dh GROUP BY 1),
rows AS (
  SELECT hy.user_id, hy.product_id,
    CAST(COALESCE(cp.previous_purchases, 0) AS BIGINT) AS previous_purchases,
    CAST(COALESCE(cp.previous_reorders, 0) AS BIGINT) AS previous_reorders,
    COALESCE(cp.customer_product_reorder_rate, 0.0) AS customer_product_reorder_rate,
    CAST(COALESCE(cp.first_purchase_order, 0) AS INT) AS first_purchase_order,
    CAST(COALESCE(cp.last_purchase_order, 0) AS INT) AS last_purchase_order,
    CAST(COALESCE(cp.purchase_recency, 0) AS INT) AS purchase_recency,
    COALESCE(cp.avg_cart_position, 0.0) AS avg_cart_position,
    CAST(COALESCE(cu.previous_orders, 0) AS BIGINT) AS previous_orders,
    COALESCE(cu.avg_basket_size, 0.0) AS avg_basket_size,
    COALESCE(cu.avg_days_between_orders, 0.0) AS avg_days_between_orders,
    COALESCE(cu.customer_reorder_rate, 0.0) AS customer_reorder_rate,
    CAST(COALESCE(pr.product_purchase_count, 0) AS BIGINT) AS product_purchase_count,
    CAST(COALESCE(pr.product_unique_customers, 0) AS BIGINT) AS product_unique_customers,
    COALESCE(pr.product_reorder_rate, 0.0) AS product_reorder_rate,
    CAST(COALESCE(ud.cdp, 0) AS BIGINT) AS customer_department_purchases,
    COALESCE(ud.cdp * 1.0 / ut.total, 0.0) AS customer_department_share,
    COALESCE(ppd.n * 1.0 / dd.n, 0.0) AS product_department_popularity,
    CAST(CASE WHEN t.user_id IS NULL THEN 0 ELSE 1 END AS INT) AS target
  FROM hy
  LEFT JOIN cp ON cp.user_id = hy.user_id AND cp.product_id = hy.product_id
  LEFT JOIN cu ON cu.user_id = hy.user_id
  LEFT JOIN pr ON pr.product_id = hy.product_id
  LEFT JOIN pd ON pd.product_id = hy.product_id
  LEFT JOIN ud ON ud.user_id = hy.user_id AND ud.department_id = pd.department_id
  LEFT JOIN ut ON ut.user_id = hy.user_id
  LEFT JOIN ppd ON ppd.product_id = hy.product_id
  LEFT JOIN dd ON dd.department_id = ppd.department_id
  LEFT JOIN t ON t.user_id = hy.user_id AND t.product_id = hy.product_id),
sp AS (SELECT *, CASE WHEN ((((user_id % 2147483648) + 2147483648) % 2147483648) * 2654435761 // 65536) % 100 < 20
                 THEN 'valid' ELSE 'train' END AS split FROM rows)
SELECT user_id, product_id, target, split FROM sp
