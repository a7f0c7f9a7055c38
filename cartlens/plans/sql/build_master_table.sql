-- Wide master: every item with order, product, aisle and department attributes.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number, order_dow, order_hour_of_day,
                  days_since_prior_order FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines))
SELECT i.order_id, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day,
       o.days_since_prior_order, i.product_id, p.product_name, p.aisle_id, a.aisle,
       p.department_id, d.department, i.add_to_cart_order, i.reordered
FROM i LEFT JOIN o USING (order_id) LEFT JOIN products p USING (product_id)
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id LEFT JOIN departments d ON d.department_id = p.department_id
