-- Positive rate of the ranking rows, in all and by the customer's reorder rate of the product.
WITH r AS (SELECT user_id, target, customer_product_reorder_rate AS x FROM {ranking_dataset}),
b AS (SELECT user_id, target, 'all' AS reorder_band FROM r
      UNION ALL SELECT user_id, target, CASE WHEN x = 0 THEN '0%' WHEN x < .25 THEN '1-24%' WHEN x < .5 THEN '25-49%'
                                             WHEN x < .75 THEN '50-74%' ELSE '75%+' END FROM r),
u AS (SELECT reorder_band, user_id, COUNT(*) AS n, SUM(target) AS t FROM b GROUP BY 1, 2)
SELECT reorder_band, SUM(n) AS ranking_rows, SUM(t) AS positives, SUM(t) / SUM(n) AS positive_rate, COUNT(*) AS customers,
       AVG(t / n) AS avg_customer_rate, MIN(t / n) AS min_customer_rate, MAX(t / n) AS max_customer_rate
FROM u GROUP BY 1
