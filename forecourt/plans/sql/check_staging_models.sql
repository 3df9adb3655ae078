SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (VALUES
    ('stg_dealerships.dealership_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_dealerships GROUP BY dealership_id HAVING count(dealership_id) > 1))),
    ('stg_dealerships.dealership_id.not_null', 'error', (SELECT count(*) - count(dealership_id) FROM stg_dealerships)),
    ('stg_salespeople.salesperson_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_salespeople GROUP BY salesperson_id
            HAVING count(salesperson_id) > 1))),
    ('stg_salespeople.salesperson_id.not_null', 'error',
        (SELECT count(*) - count(salesperson_id) FROM stg_salespeople)),
    ('stg_salespeople.dealership_id.relationships', 'error',
        (SELECT count(dealership_id) FROM stg_salespeople ANTI JOIN stg_dealerships USING (dealership_id))),
    ('stg_technicians.technician_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_technicians GROUP BY technician_id HAVING count(technician_id) > 1))),
    ('stg_technicians.technician_id.not_null', 'error', (SELECT count(*) - count(technician_id) FROM stg_technicians)),
    ('stg_technicians.dealership_id.relationships', 'error',
        (SELECT count(dealership_id) FROM stg_technicians ANTI JOIN stg_dealerships USING (dealership_id))),
    ('stg_customers.customer_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('stg_customers.customer_id.not_null', 'error', (SELECT count(*) - count(customer_id) FROM stg_customers)),
    ('stg_customers.is_valid_email.accepted_values', 'warn',
        (SELECT count(DISTINCT is_valid_email) FROM stg_customers
         WHERE NOT is_valid_email AND email_cleaned IS NOT NULL)),
    ('stg_customers.is_valid_date_of_birth.accepted_values', 'warn',
        (SELECT count(DISTINCT is_valid_date_of_birth) FROM stg_customers WHERE NOT is_valid_date_of_birth)),
    ('stg_leads.lead_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_leads GROUP BY lead_id HAVING count(lead_id) > 1))),
    ('stg_leads.lead_id.not_null', 'error', (SELECT count(*) - count(lead_id) FROM stg_leads)),
    ('stg_leads.customer_id.relationships', 'warn',
        (SELECT count(customer_id) FROM stg_leads ANTI JOIN stg_customers USING (customer_id))),
    ('stg_vehicles.vehicle_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_vehicles GROUP BY vehicle_id HAVING count(vehicle_id) > 1))),
    ('stg_vehicles.vehicle_id.not_null', 'error', (SELECT count(*) - count(vehicle_id) FROM stg_vehicles)),
    ('stg_vehicles.vin.not_null', 'error', (SELECT count(*) - count(vin) FROM stg_vehicles)),
    ('stg_vehicles.vin.unique', 'warn',
        (SELECT count(*) FROM (SELECT 1 FROM stg_vehicles GROUP BY vin HAVING count(vin) > 1))),
    ('stg_vehicles.dealership_id.relationships', 'error',
        (SELECT count(dealership_id) FROM stg_vehicles ANTI JOIN stg_dealerships USING (dealership_id))),
    ('stg_vehicles.title_status.accepted_values', 'warn',
        (SELECT count(DISTINCT title_status) FROM stg_vehicles
         WHERE title_status NOT IN ('clean', 'salvage', 'rebuilt'))),
    ('stg_sales_transactions.transaction_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_sales_transactions GROUP BY transaction_id
            HAVING count(transaction_id) > 1))),
    ('stg_sales_transactions.transaction_id.not_null', 'error',
        (SELECT count(*) - count(transaction_id) FROM stg_sales_transactions)),
    ('stg_sales_transactions.customer_id.relationships', 'warn',
        (SELECT count(customer_id) FROM stg_sales_transactions ANTI JOIN stg_customers USING (customer_id))),
    ('stg_sales_transactions.vehicle_id.relationships', 'warn',
        (SELECT count(vehicle_id) FROM stg_sales_transactions ANTI JOIN stg_vehicles USING (vehicle_id))),
    ('stg_sales_transactions.financing_type.accepted_values', 'error',
        (SELECT count(DISTINCT financing_type) FROM stg_sales_transactions
         WHERE financing_type NOT IN ('cash', 'finance', 'lease'))),
    ('stg_parts.part_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_parts GROUP BY part_id HAVING count(part_id) > 1))),
    ('stg_parts.part_id.not_null', 'error', (SELECT count(*) - count(part_id) FROM stg_parts)),
    ('stg_service_orders.service_order_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_service_orders GROUP BY service_order_id
            HAVING count(service_order_id) > 1))),
    ('stg_service_orders.service_order_id.not_null', 'error',
        (SELECT count(*) - count(service_order_id) FROM stg_service_orders)),
    ('stg_service_orders.technician_id.relationships', 'warn',
        (SELECT count(technician_id) FROM stg_service_orders ANTI JOIN stg_technicians USING (technician_id))),
    ('stg_service_orders.vehicle_id.relationships', 'warn',
        (SELECT count(vehicle_id) FROM stg_service_orders ANTI JOIN stg_vehicles USING (vehicle_id))),
    ('stg_service_line_items.line_item_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_service_line_items GROUP BY line_item_id
            HAVING count(line_item_id) > 1))),
    ('stg_service_line_items.line_item_id.not_null', 'error',
        (SELECT count(*) - count(line_item_id) FROM stg_service_line_items)),
    ('stg_service_line_items.service_order_id.relationships', 'error',
        (SELECT count(service_order_id) FROM stg_service_line_items
            ANTI JOIN stg_service_orders USING (service_order_id))),
    ('stg_service_line_items.part_id.relationships', 'warn',
        (SELECT count(part_id) FROM stg_service_line_items ANTI JOIN stg_parts USING (part_id))),
    ('stg_payments.payment_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_payments GROUP BY payment_id HAVING count(payment_id) > 1))),
    ('stg_payments.payment_id.not_null', 'error', (SELECT count(*) - count(payment_id) FROM stg_payments)),
    ('stg_payments.amount.not_null', 'error', (SELECT count(*) - count(amount) FROM stg_payments))
) AS counted (check_name, severity, failures)
