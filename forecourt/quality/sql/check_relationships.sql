SELECT *
FROM (
    SELECT 'stg_salespeople' AS model_name, 'dealership_id' AS column_name, salesperson_id AS row_id,
        dealership_id AS missing_key
    FROM stg_salespeople ANTI JOIN stg_dealerships USING (dealership_id)
    UNION ALL
    SELECT 'stg_technicians', 'dealership_id', technician_id, dealership_id
    FROM stg_technicians ANTI JOIN stg_dealerships USING (dealership_id)
    UNION ALL
    SELECT 'stg_vehicles', 'dealership_id', vehicle_id, dealership_id
    FROM stg_vehicles ANTI JOIN stg_dealerships USING (dealership_id)
    UNION ALL
    SELECT 'stg_leads', 'customer_id', lead_id, customer_id
    FROM stg_leads ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_sales_transactions', 'customer_id', transaction_id, customer_id
    FROM stg_sales_transactions ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_sales_transactions', 'vehicle_id', transaction_id, vehicle_id
    FROM stg_sales_transactions ANTI JOIN stg_vehicles USING (vehicle_id)
    UNION ALL
    SELECT 'stg_service_orders', 'vehicle_id', service_order_id, vehicle_id
    FROM stg_service_orders ANTI JOIN stg_vehicles USING (vehicle_id)
    UNION ALL
    SELECT 'stg_service_orders', 'technician_id', service_order_id, technician_id
    FROM stg_service_orders ANTI JOIN stg_technicians USING (technician_id)
    UNION ALL
    SELECT 'stg_service_line_items', 'service_order_id', line_item_id, service_order_id
    FROM stg_service_line_items ANTI JOIN stg_service_orders USING (service_order_id)
    UNION ALL
    SELECT 'stg_service_line_items', 'part_id', line_item_id, part_id
    FROM stg_service_line_items ANTI JOIN stg_parts USING (part_id)
)
WHERE missing_key IS NOT NULL
