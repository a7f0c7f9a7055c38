-- Per customer prior-order statistics, averaged per item (the default weighting).
WITH o AS (SELECT DISTINCT order_id, user_id, days_since_prior_order FROM shop_orders
           WHERE eval_set = 'prior'),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines),
per_order AS (SELECT user_id, order_id, ANY_VALUE(days_since_prior_order) AS gap,
                     COUNT(*) AS n, SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS r
              FROM i JOIN o USING (order_id) GROUP BY 1, 2)
SELECT user_id,
       CAST(COUNT(*) AS BIGINT) AS previous_orders,
       CAST(SUM(n) AS BIGINT) AS total_items,
       SUM(n * n) * 1.0 / SUM(n) AS avg_basket_size,
       COALESCE(SUM(gap * n) / SUM(CASE WHEN gap IS NOT NULL THEN n END), 0.0) AS avg_days_between_orders,
       SUM(r) * 1.0 / SUM(n) AS customer_reorder_rate
FROM per_order GROUP BY 1
