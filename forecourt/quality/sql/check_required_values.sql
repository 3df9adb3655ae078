SELECT * EXCLUDE (missing)
FROM (
    SELECT 'stg_vehicles' AS model_name, 'vin' AS column_name, vehicle_id AS row_id, vin IS NULL AS missing
    FROM stg_vehicles
    UNION ALL
    SELECT 'stg_payments', 'amount', payment_id, amount IS NULL FROM stg_payments
    UNION ALL
    SELECT 'stg_sales_transactions', 'vehicle_id', transaction_id, vehicle_id IS NULL FROM stg_sales_transactions
    UNION ALL
    SELECT 'stg_sales_transactions', 'customer_id', transaction_id, customer_id IS NULL FROM stg_sales_transactions
    UNION ALL
    SELECT 'stg_service_orders', 'customer_id', service_order_id, customer_id IS NULL FROM stg_service_orders
    UNION ALL
    SELECT 'stg_service_orders', 'technician_id', service_order_id, technician_id IS NULL FROM stg_service_orders
    UNION ALL
    SELECT 'stg_service_line_items', 'service_order_id', line_item_id, service_order_id IS NULL
    FROM stg_service_line_items
)
WHERE missing
