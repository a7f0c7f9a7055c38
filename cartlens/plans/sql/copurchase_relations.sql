-- Association rules A -> B over customers' prior purchases, support at least 3.
WITH o AS (SELECT DISTINCT order_id, user_id, eval_set FROM shop_orders),
pr AS (SELECT DISTINCT o.user_id, l.product_id FROM prior_lines l
       JOIN o ON o.order_id = l.order_id AND o.eval_set = 'prior'),
reach AS (SELECT product_id, COUNT(*) AS n FROM pr GROUP BY 1),
s AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS support
      FROM pr a JOIN pr b ON a.user_id = b.user_id AND a.product_id <> b.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT product_a, product_b, CAST(support AS BIGINT) AS support, CAST(reach.n AS BIGINT) AS customers_a,
       support * 1.0 / reach.n AS confidence,
       CAST(ROW_NUMBER() OVER (PARTITION BY product_a
                               ORDER BY support * 1.0 / reach.n DESC, support DESC, product_b) AS INT)
         AS neighbour_rank
FROM s JOIN reach ON reach.product_id = s.product_a
