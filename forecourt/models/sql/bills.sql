SELECT 'sale' AS reference_type, transaction_id AS reference_id, sale_price::DECIMAL(18, 2) AS billed,
    sale_status AS status, dealership_id, sale_date AS bill_date
FROM fct_sales_transactions
UNION ALL
SELECT 'service', service_order_id, total_amount::DECIMAL(18, 2), status, dealership_id, started_at::DATE
FROM fct_service_orders
