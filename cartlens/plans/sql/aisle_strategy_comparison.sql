-- Size and target coverage of the hybrid candidates, without and with the aisle candidates.
WITH t AS (SELECT user_id, product_id FROM {target_labels}),
h AS (SELECT user_id, product_id FROM {hybrid_candidates}),
c AS (SELECT 'B' AS strategy, * FROM h
      UNION ALL SELECT 'B + Aisle', * FROM (SELECT * FROM h UNION SELECT user_id, product_id FROM {aisle_candidates})),
sizes AS (SELECT strategy, SUM(n) AS candidates, AVG(n) AS avg_candidates, MEDIAN(n) AS median_candidates
          FROM (SELECT strategy, user_id, COUNT(*) AS n FROM c GROUP BY 1, 2) GROUP BY 1),
users AS (SELECT s.strategy, t.user_id, COUNT(*) AS n, COUNT(c.user_id) AS found
          FROM t CROSS JOIN (SELECT DISTINCT strategy FROM c) s
          LEFT JOIN c ON c.strategy = s.strategy AND c.user_id = t.user_id AND c.product_id = t.product_id GROUP BY 1, 2)
SELECT strategy, ANY_VALUE(candidates) AS candidates, ANY_VALUE(avg_candidates) AS avg_candidates,
       ANY_VALUE(median_candidates) AS median_candidates, SUM(found) AS covered_targets,
       100.0 * SUM(found) / SUM(n) AS pair_coverage, COUNT(*) FILTER (found = n) AS full_customers,
       100.0 * COUNT(*) FILTER (found = n) / COUNT(*) AS full_coverage
FROM users JOIN sizes USING (strategy) GROUP BY 1
