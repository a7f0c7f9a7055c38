-- Valid landed orders, one row per order_id.
SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       days_since_prior_order
FROM shop_orders
WHERE order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23 AND order_number >= 1
  AND eval_set IN ('prior', 'train', 'test')
