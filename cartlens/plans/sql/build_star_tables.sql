-- Product dimension of the star: products bought at least once, with lookups.
WITH i AS (SELECT DISTINCT product_id FROM (SELECT product_id FROM prior_lines
                                            UNION ALL SELECT product_id FROM train_lines))
SELECT i.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
FROM i LEFT JOIN products p USING (product_id)
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id LEFT JOIN departments d ON d.department_id = p.department_id
