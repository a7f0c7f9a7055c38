-- The average customer: plain means over the customers table.
SELECT COUNT(*) AS customers, AVG(total_orders) AS avg_orders, AVG(total_items) AS avg_items,
       AVG(avg_items_per_order) AS avg_basket, AVG(reorder_rate) AS avg_reorder_rate,
       AVG(avg_days_between_orders) AS avg_days_between_orders
FROM {build_customers_table}
