-- Level, trend and spread of past reorder rates, and changes in ordering pace.
WITH w AS (
    SELECT *, previous_order_reorder_rate AS r, current_order_days_since_prior AS g,
           historical_avg_days_between_orders AS h, recent_3_order_interval AS g3,
           AVG(previous_order_reorder_rate) OVER five AS r5, AVG(current_order_days_since_prior) OVER five AS g5,
           COALESCE(STDDEV_SAMP(previous_order_reorder_rate) OVER three, 0) AS s3,
           COALESCE(STDDEV_SAMP(previous_order_reorder_rate) OVER five, 0) AS s5
    FROM {prediction_points}
    WINDOW three AS (PARTITION BY user_id ORDER BY prediction_order_number ROWS 2 PRECEDING),
           five AS (PARTITION BY user_id ORDER BY prediction_order_number ROWS 4 PRECEDING)),
c AS (SELECT *, CASE WHEN s3 < 1e-6 THEN 0 ELSE s3 END AS std3, CASE WHEN s5 < 1e-6 THEN 0 ELSE s5 END AS std5 FROM w)
SELECT prediction_order_id, r5 AS recent_5_reorder_rate, std3 AS reorder_std_3, std5 AS reorder_std_5,
       recent_3_order_reorder_rate - historical_reorder_rate AS reorder_trend_3,
       r - historical_reorder_rate AS reorder_trend_previous,
       CASE WHEN g3 = 0 THEN 0 ELSE 1 / g3 END AS recent_3_frequency,
       CASE WHEN g5 = 0 THEN 0 ELSE 1 / g5 END AS recent_5_frequency,
       CASE WHEN h = 0 THEN 0 ELSE g / h END AS interval_ratio, g3 - g5 AS interval_trend,
       CASE WHEN g3 = 0 THEN 0 ELSE 1 / g3 END - CASE WHEN h = 0 THEN 0 ELSE previous_orders / h END AS frequency_change,
       1 / (std3 + 1e-6) AS reorder_consistency, previous_orders / (g + 1) AS activity_maturity
FROM c
