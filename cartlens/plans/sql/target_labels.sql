-- Distinct products of each customer's train order, flagged when bought before.
WITH o AS (SELECT DISTINCT order_id, user_id, eval_set FROM shop_orders),
t AS (SELECT o.user_id, l.product_id, MIN(l.order_id) AS order_id
      FROM train_lines l JOIN o ON o.order_id = l.order_id AND o.eval_set = 'train'
      GROUP BY 1, 2),
owned AS (SELECT DISTINCT o.user_id, l.product_id
          FROM prior_lines l JOIN o ON o.order_id = l.order_id AND o.eval_set = 'prior')
SELECT t.user_id, t.product_id, t.order_id,
       CAST(CASE WHEN owned.user_id IS NULL THEN 0 ELSE 1 END AS INT) AS previously_bought
FROM t LEFT JOIN owned USING (user_id, product_id)
