-- Reorder flag distribution over all item rows as stored.
WITH a AS (SELECT reordered FROM prior_lines UNION ALL SELECT reordered FROM train_lines)
SELECT reordered, CAST(COUNT(*) AS BIGINT) AS item_count, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM a GROUP BY 1
