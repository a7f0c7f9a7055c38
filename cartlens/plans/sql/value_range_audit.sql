-- Range audit of day of week, hour, cart position and day gap.
WITH it AS (SELECT add_to_cart_order FROM prior_lines UNION ALL SELECT add_to_cart_order FROM train_lines)
SELECT 'order_dow' AS field, MIN(order_dow)::DOUBLE AS min_value, MAX(order_dow)::DOUBLE AS max_value,
       CAST(COUNT(DISTINCT order_dow) AS BIGINT) AS distinct_values,
       CAST(COUNT(*) - COUNT(order_dow) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE order_dow < 0 OR order_dow > 6) AS BIGINT) AS invalid_count
FROM shop_orders
UNION ALL
SELECT 'order_hour_of_day', MIN(order_hour_of_day), MAX(order_hour_of_day), COUNT(DISTINCT order_hour_of_day),
       COUNT(*) - COUNT(order_hour_of_day), COUNT(*) FILTER (WHERE order_hour_of_day < 0 OR order_hour_of_day > 23)
FROM shop_orders
UNION ALL
SELECT 'add_to_cart_order', MIN(add_to_cart_order), MAX(add_to_cart_order), COUNT(DISTINCT add_to_cart_order),
       COUNT(*) - COUNT(add_to_cart_order), COUNT(*) FILTER (WHERE add_to_cart_order < 1)
FROM it
UNION ALL
SELECT 'days_since_prior_order', MIN(days_since_prior_order), MAX(days_since_prior_order),
       COUNT(DISTINCT days_since_prior_order), COUNT(*) - COUNT(days_since_prior_order),
       COUNT(*) FILTER (WHERE days_since_prior_order < 0 OR days_since_prior_order > 30)
FROM shop_orders
