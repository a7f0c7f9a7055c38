-- How far pace, basket and reordering lately moved from what is usual for the customer, and how steady they are.
SELECT prediction_order_id,
       AVG(current_order_days_since_prior) OVER five AS gap_mean_5,
       COALESCE(STDDEV_SAMP(current_order_days_since_prior) OVER three, 0) AS gap_std_3,
       COALESCE(STDDEV_SAMP(current_order_days_since_prior) OVER five, 0) AS gap_std_5,
       current_order_days_since_prior - historical_avg_days_between_orders AS gap_last_change,
       recent_3_order_interval - historical_avg_days_between_orders AS gap_recent_change,
       COALESCE(current_order_days_since_prior / NULLIF(historical_avg_days_between_orders, 0), 0) AS gap_ratio,
       AVG(previous_basket_size) OVER five AS basket_mean_5,
       COALESCE(STDDEV_SAMP(previous_basket_size) OVER three, 0) AS basket_std_3,
       COALESCE(STDDEV_SAMP(previous_basket_size) OVER five, 0) AS basket_std_5,
       previous_basket_size - historical_avg_basket_size AS basket_last_change,
       recent_3_order_basket - historical_avg_basket_size AS basket_recent_change,
       COALESCE(previous_basket_size / NULLIF(historical_avg_basket_size, 0), 0) AS basket_ratio,
       AVG(previous_order_reorder_rate) OVER five AS reorder_mean_5,
       COALESCE(STDDEV_SAMP(previous_order_reorder_rate) OVER three, 0) AS reorder_std_3,
       COALESCE(STDDEV_SAMP(previous_order_reorder_rate) OVER five, 0) AS reorder_std_5,
       previous_order_reorder_rate - historical_reorder_rate AS reorder_last_change,
       recent_3_order_reorder_rate - historical_reorder_rate AS reorder_recent_change,
       COALESCE(previous_order_reorder_rate / NULLIF(historical_reorder_rate, 0), 0) AS reorder_ratio
FROM {prediction_points}
WINDOW three AS (PARTITION BY user_id ORDER BY prediction_order_number ROWS 2 PRECEDING),
       five AS (PARTITION BY user_id ORDER BY prediction_order_number ROWS 4 PRECEDING)
