SELECT *
FROM (
    SELECT 'dim_customers' AS model_name, customer_id AS row_id, unnest(['email', 'phone', 'state']) AS column_name,
        unnest([r.email, r.phone, r.state]) AS raw_value, unnest([c.email, c.phone, c.state]) AS clean_value
    FROM raw_customers r JOIN dim_customers c USING (customer_id)
    UNION ALL
    SELECT 'dim_vehicles', vehicle_id, unnest(['make', 'status', 'title_status']),
        unnest([r.make, r.status, r.title_status]), unnest([c.make, c.status, c.title_status])
    FROM raw_vehicles r JOIN dim_vehicles c USING (vehicle_id)
    UNION ALL
    SELECT 'dim_parts', part_id, 'part_number', r.part_number, c.part_number
    FROM raw_parts r JOIN dim_parts c USING (part_id)
    UNION ALL
    SELECT 'fct_sales_transactions', transaction_id, 'financing_type', r.financing_type, c.financing_type
    FROM raw_sales_transactions r JOIN fct_sales_transactions c USING (transaction_id)
    UNION ALL
    SELECT 'fct_service_line_items', line_item_id, 'line_type', r.line_type, c.line_type
    FROM raw_service_line_items r JOIN fct_service_line_items c USING (line_item_id)
)
WHERE raw_value IS DISTINCT FROM clean_value
