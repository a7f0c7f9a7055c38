-- Valid item rows of both files, one per (order_id, product_id), latest landing wins.
WITH a AS (SELECT *, 'prior' AS eval_set FROM prior_lines
           UNION ALL SELECT *, 'train' AS eval_set FROM train_lines),
v AS (SELECT * FROM a WHERE add_to_cart_order >= 1 AND reordered IN (0, 1))
SELECT order_id, product_id, arg_max(add_to_cart_order, loaded_at) AS add_to_cart_order,
       arg_max(reordered, loaded_at) AS reordered, arg_max(eval_set, loaded_at) AS eval_set,
       timezone('UTC', MAX(loaded_at)) AS loaded_at
FROM v GROUP BY 1, 2
