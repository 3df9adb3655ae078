SELECT 'sale' AS kind, dealership_id, customer_id, sale_date AS day, price FROM completed_sales
UNION ALL
SELECT 'service', dealership_id, customer_id, started_at::DATE, price FROM completed_orders
