SELECT *
FROM (
    SELECT 'stg_sales_transactions' AS model_name, 'sale_price' AS column_name, transaction_id AS row_id,
        sale_price AS value
    FROM stg_sales_transactions
    UNION ALL SELECT 'stg_vehicles', 'cost', vehicle_id, cost FROM stg_vehicles
    UNION ALL SELECT 'stg_vehicles', 'list_price', vehicle_id, list_price FROM stg_vehicles
    UNION ALL SELECT 'stg_service_line_items', 'quantity', line_item_id, quantity FROM stg_service_line_items
    UNION ALL SELECT 'stg_service_line_items', 'unit_price', line_item_id, unit_price FROM stg_service_line_items
)
WHERE value <= 0
