-- One row per order with items.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number, order_dow, order_hour_of_day,
                  days_since_prior_order FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines))
SELECT o.order_id, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order,
       CAST(COUNT(*) AS BIGINT) AS basket_size,
       CAST(SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS BIGINT) AS reorder_items,
       SUM(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) * 1.0 / COUNT(*) AS order_reorder_rate
FROM i JOIN o USING (order_id)
GROUP BY 1, 2, 3, 4, 5, 6
