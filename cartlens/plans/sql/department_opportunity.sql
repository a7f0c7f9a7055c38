-- Department quadrant and min-max scored opportunity.
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM shop_orders),
i AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
      FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)),
oi AS (SELECT o.user_id, o.order_number, i.* FROM i JOIN o USING (order_id)),
di AS (SELECT oi.*, p.department_id, d.department FROM oi JOIN products p USING (product_id)
       JOIN departments d ON d.department_id = p.department_id)
, t AS (SELECT COUNT(DISTINCT user_id) AS n FROM oi),
s AS (SELECT department_id, department, CAST(COUNT(*) AS BIGINT) AS total_purchases,
             100.0 * AVG(CASE WHEN reordered = 1 THEN 1.0 ELSE 0.0 END) AS reorder_rate,
             100.0 * COUNT(DISTINCT user_id) / (SELECT n FROM t) AS penetration
      FROM di GROUP BY 1, 2),
m AS (SELECT MEDIAN(total_purchases) AS vm, MEDIAN(reorder_rate) AS rm,
             MIN(penetration) AS p0, MAX(penetration) AS p1, MIN(reorder_rate) AS r0, MAX(reorder_rate) AS r1,
             MIN(total_purchases) AS v0, MAX(total_purchases) AS v1 FROM s),
sc AS (SELECT s.*, CASE WHEN total_purchases >= vm AND reorder_rate >= rm THEN 'High Volume / High Reorder'
                         WHEN total_purchases >= vm THEN 'High Volume / Lower Reorder'
                         WHEN reorder_rate >= rm THEN 'Lower Volume / High Reorder'
                         ELSE 'Lower Volume / Lower Reorder' END AS quadrant,
              0.40 * (CASE WHEN p1 = p0 THEN 0.5 ELSE (penetration - p0) / (p1 - p0) END)
              + 0.35 * (CASE WHEN r1 = r0 THEN 0.5 ELSE (reorder_rate - r0) / (r1 - r0) END)
              + 0.25 * (CASE WHEN v1 = v0 THEN 0.5 ELSE (total_purchases - v0) * 1.0 / (v1 - v0) END) AS score
       FROM s, m)
SELECT department_id, department, total_purchases, reorder_rate, penetration, quadrant, score,
       CAST(ROW_NUMBER() OVER (ORDER BY score DESC, department_id) AS INTEGER) AS opportunity_rank
FROM sc
