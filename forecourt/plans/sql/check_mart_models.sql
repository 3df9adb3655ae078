SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (VALUES
    ('int_customer_dedup.customer_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM int_customer_dedup GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('int_customer_dedup.customer_id.not_null', 'error',
        (SELECT count(*) - count(customer_id) FROM int_customer_dedup)),
    ('int_service_order_totals.service_order_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM int_service_order_totals GROUP BY service_order_id
            HAVING count(service_order_id) > 1))),
    ('int_service_order_totals.service_order_id.not_null', 'error',
        (SELECT count(*) - count(service_order_id) FROM int_service_order_totals)),
    ('int_vehicle_sale_status.vehicle_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM int_vehicle_sale_status GROUP BY vehicle_id
            HAVING count(vehicle_id) > 1))),
    ('int_vehicle_sale_status.vehicle_id.not_null', 'error',
        (SELECT count(*) - count(vehicle_id) FROM int_vehicle_sale_status)),
    ('dim_dealerships.dealership_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM dim_dealerships GROUP BY dealership_id HAVING count(dealership_id) > 1))),
    ('dim_dealerships.dealership_id.not_null', 'error', (SELECT count(*) - count(dealership_id) FROM dim_dealerships)),
    ('dim_salespeople.salesperson_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM dim_salespeople GROUP BY salesperson_id
            HAVING count(salesperson_id) > 1))),
    ('dim_salespeople.salesperson_id.not_null', 'error',
        (SELECT count(*) - count(salesperson_id) FROM dim_salespeople)),
    ('dim_salespeople.phone.valid_phone_format', 'error',
        (SELECT count(*) FROM dim_salespeople WHERE length(phone) <> 10)),
    ('dim_technicians.technician_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM dim_technicians GROUP BY technician_id HAVING count(technician_id) > 1))),
    ('dim_technicians.technician_id.not_null', 'error', (SELECT count(*) - count(technician_id) FROM dim_technicians)),
    ('dim_customers.customer_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('dim_customers.customer_id.not_null', 'error', (SELECT count(*) - count(customer_id) FROM dim_customers)),
    ('dim_customers.phone.valid_phone_format', 'error', (SELECT count(*) FROM dim_customers WHERE length(phone) <> 10)),
    ('dim_customers.is_valid_email.accepted_values', 'warn',
        (SELECT count(DISTINCT is_valid_email) FROM dim_customers WHERE NOT is_valid_email AND email IS NOT NULL)),
    ('dim_vehicles.vehicle_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM dim_vehicles GROUP BY vehicle_id HAVING count(vehicle_id) > 1))),
    ('dim_vehicles.vehicle_id.not_null', 'error', (SELECT count(*) - count(vehicle_id) FROM dim_vehicles)),
    ('dim_vehicles.status_matches.accepted_values', 'warn',
        (SELECT count(DISTINCT status_matches) FROM dim_vehicles WHERE NOT status_matches)),
    ('dim_vehicles.is_valid_pricing.accepted_values', 'warn',
        (SELECT count(DISTINCT is_valid_pricing) FROM dim_vehicles WHERE NOT is_valid_pricing)),
    ('dim_vehicles.is_duplicate_vin.accepted_values', 'warn',
        (SELECT count(DISTINCT is_duplicate_vin) FROM dim_vehicles WHERE is_duplicate_vin)),
    ('dim_parts.part_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM dim_parts GROUP BY part_id HAVING count(part_id) > 1))),
    ('dim_parts.part_id.not_null', 'error', (SELECT count(*) - count(part_id) FROM dim_parts)),
    ('dim_parts.is_valid_pricing.accepted_values', 'warn',
        (SELECT count(DISTINCT is_valid_pricing) FROM dim_parts WHERE NOT is_valid_pricing)),
    ('dim_parts.is_valid_quantity.accepted_values', 'warn',
        (SELECT count(DISTINCT is_valid_quantity) FROM dim_parts WHERE NOT is_valid_quantity)),
    ('fct_sales_transactions.transaction_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM fct_sales_transactions GROUP BY transaction_id
            HAVING count(transaction_id) > 1))),
    ('fct_sales_transactions.transaction_id.not_null', 'error',
        (SELECT count(*) - count(transaction_id) FROM fct_sales_transactions)),
    ('fct_sales_transactions.customer_id.relationships', 'error',
        (SELECT count(customer_id) FROM fct_sales_transactions ANTI JOIN dim_customers USING (customer_id))),
    ('fct_sales_transactions.vehicle_id.relationships', 'error',
        (SELECT count(vehicle_id) FROM fct_sales_transactions ANTI JOIN dim_vehicles USING (vehicle_id))),
    ('fct_sales_transactions.sale_price.positive_value', 'error',
        (SELECT count(*) FROM fct_sales_transactions WHERE sale_price <= 0)),
    ('fct_sales_transactions.financing_type.accepted_values', 'error',
        (SELECT count(DISTINCT financing_type) FROM fct_sales_transactions
         WHERE financing_type NOT IN ('cash', 'finance', 'lease'))),
    ('fct_service_orders.service_order_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM fct_service_orders GROUP BY service_order_id
            HAVING count(service_order_id) > 1))),
    ('fct_service_orders.service_order_id.not_null', 'error',
        (SELECT count(*) - count(service_order_id) FROM fct_service_orders)),
    ('fct_service_orders.technician_id.relationships', 'error',
        (SELECT count(technician_id) FROM fct_service_orders ANTI JOIN dim_technicians USING (technician_id))),
    ('fct_service_orders.has_timestamp_anomaly.accepted_values', 'warn',
        (SELECT count(DISTINCT has_timestamp_anomaly) FROM fct_service_orders WHERE has_timestamp_anomaly)),
    ('fct_service_line_items.line_item_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM fct_service_line_items GROUP BY line_item_id
            HAVING count(line_item_id) > 1))),
    ('fct_service_line_items.line_item_id.not_null', 'error',
        (SELECT count(*) - count(line_item_id) FROM fct_service_line_items)),
    ('fct_service_line_items.service_order_id.relationships', 'error',
        (SELECT count(service_order_id) FROM fct_service_line_items
            ANTI JOIN fct_service_orders USING (service_order_id))),
    ('fct_service_line_items.part_id.relationships', 'error',
        (SELECT count(part_id) FROM fct_service_line_items ANTI JOIN dim_parts USING (part_id))),
    ('fct_service_line_items.is_valid_line.accepted_values', 'warn',
        (SELECT count(DISTINCT is_valid_line) FROM fct_service_line_items WHERE NOT is_valid_line))
) AS counted (check_name, severity, failures)
