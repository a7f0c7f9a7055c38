-- The latest point of every customer with at least two is for validation.
SELECT user_id, prediction_order_id,
       prediction_order_number = MAX(prediction_order_number) OVER (PARTITION BY user_id) AS is_validation
FROM {prediction_points}
QUALIFY COUNT(*) OVER (PARTITION BY user_id) >= 2
