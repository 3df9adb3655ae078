SELECT 'raw_customers' AS table_name, customer_id AS row_id, 're_entered' AS reason, kept_id
FROM customer_entries WHERE customer_id <> kept_id
UNION ALL
SELECT 'raw_vehicles', vehicle_id, 're_entered', kept_id FROM vehicle_entries WHERE vehicle_id <> kept_id
UNION ALL
SELECT 'raw_sales_transactions', transaction_id, reason, if(reason = 'double_booked', first_id, NULL)
FROM sale_verdicts WHERE reason IS NOT NULL
UNION ALL
SELECT 'raw_service_orders', service_order_id, 'unknown_technician', NULL
FROM raw_service_orders ANTI JOIN fct_service_orders USING (service_order_id)
UNION ALL
SELECT 'raw_service_line_items', line_item_id, reason, NULL FROM line_verdicts WHERE reason IS NOT NULL
