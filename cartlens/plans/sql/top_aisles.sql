-- The 20 aisles with most items.
WITH i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
           FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
ai AS (SELECT i.*, a.aisle_id, a.aisle FROM i JOIN products p USING (product_id) JOIN aisles a ON a.aisle_id = p.aisle_id),
s AS (SELECT aisle_id, aisle, CAST(COUNT(*) AS BIGINT) AS items, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products,
             100.0 * AVG(CASE WHEN reordered = 1 THEN 1.0 ELSE 0.0 END) AS reorder_rate
      FROM ai GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY items DESC, aisle_id) AS INTEGER) AS rank_no, aisle_id, aisle, items, orders,
       products, reorder_rate
FROM s ORDER BY rank_no LIMIT 20
