WITH faults (table_name, row_id, reason, priority) AS (
    SELECT table_name, row_id, 'unknown_dealership', 1
    FROM (
        SELECT 'raw_salespeople' AS table_name, salesperson_id AS row_id, dealership_id FROM raw_salespeople
        UNION ALL SELECT 'raw_technicians', technician_id, dealership_id FROM raw_technicians
        UNION ALL SELECT 'raw_vehicles', vehicle_id, dealership_id FROM raw_vehicles
    )
    ANTI JOIN raw_dealerships USING (dealership_id)
    WHERE dealership_id IS NOT NULL
    UNION ALL
    SELECT table_name, row_id, 'bad_phone', 2
    FROM (
        SELECT 'raw_salespeople' AS table_name, salesperson_id AS row_id, phone FROM raw_salespeople
        UNION ALL SELECT 'raw_customers', customer_id, phone FROM raw_customers
    )
    WHERE NOT regexp_full_match(regexp_replace(phone, '\D', '', 'g'), '1?\d{10}')
    UNION ALL
    SELECT 'raw_vehicles', vehicle_id, 'missing_vin', 2 FROM raw_vehicles WHERE coalesce(vin, '') = ''
    UNION ALL
    SELECT 'raw_service_line_items', line_item_id, 'unknown_order', 1
    FROM raw_service_line_items ANTI JOIN raw_service_orders USING (service_order_id)
    WHERE service_order_id IS NOT NULL
    UNION ALL
    SELECT 'raw_payments', payment_id, if(amount IS NULL, 'missing_amount', 'repeated'), 1
    FROM raw_payments
    QUALIFY amount IS NULL OR row_number() OVER (PARTITION BY payment_id) > 1
    UNION ALL
    SELECT 'raw_leads', lead_id, 'repeated', 1 FROM raw_leads QUALIFY row_number() OVER (PARTITION BY lead_id) > 1
    UNION ALL
    SELECT 'raw_sales_transactions', transaction_id, 'bad_financing', 1
    FROM stg_sales_transactions
    WHERE financing_type NOT IN ('cash', 'finance', 'lease')
    UNION ALL
    SELECT 'raw_sales_transactions', transaction_id, 'before_acquisition', 2
    FROM raw_sales_transactions JOIN raw_vehicles USING (vehicle_id)
    WHERE sale_date < acquisition_date
),
remaining_sales AS (
    SELECT * FROM raw_sales_transactions
    WHERE transaction_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'raw_sales_transactions')
),
remaining_customers AS (
    SELECT min(customer_id) AS customer_id
    FROM raw_customers
    WHERE customer_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'raw_customers')
    GROUP BY first_name, last_name, phone, address, city, state, zip, date_of_birth
),
remaining_vehicles AS (
    SELECT min(vehicle_id) AS vehicle_id
    FROM raw_vehicles
    WHERE vehicle_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'raw_vehicles')
    GROUP BY vin, make, model, model_year, acquisition_date, dealership_id
),
resold AS (
    SELECT vehicle_id
    FROM (
        SELECT * FROM remaining_sales
        WHERE sale_price > 0
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, customer_id, sale_date ORDER BY transaction_id) = 1
    )
    SEMI JOIN remaining_customers USING (customer_id)
    SEMI JOIN remaining_vehicles USING (vehicle_id)
    WHERE sale_status = 'completed'
    GROUP BY vehicle_id
    HAVING count(*) > 1
)
SELECT table_name, row_id, reason, count(*) AS rows_set_aside
FROM faults
GROUP BY table_name, row_id, reason, priority
QUALIFY priority = min(priority) OVER (PARTITION BY table_name, row_id)
UNION ALL
SELECT 'raw_sales_transactions', transaction_id, 'sold_twice', 1 FROM remaining_sales SEMI JOIN resold USING (vehicle_id)
