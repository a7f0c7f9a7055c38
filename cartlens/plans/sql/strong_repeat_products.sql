-- Products with at least 1,000 purchases and 75 percent reorders.
SELECT product_id, product_name, department, total_purchases, unique_customers, reorder_rate
FROM {build_product_features} WHERE total_purchases >= 1000 AND reorder_rate >= 75
