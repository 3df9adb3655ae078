SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_vehicles' AS model_name, 'vin' AS column_name, vin AS value FROM stg_vehicles
    UNION ALL SELECT 'stg_leads', 'lead_id', lead_id::VARCHAR FROM stg_leads
    UNION ALL SELECT 'stg_payments', 'payment_id', payment_id::VARCHAR FROM stg_payments
    UNION ALL SELECT 'stg_service_line_items', 'line_item_id', line_item_id::VARCHAR FROM stg_service_line_items
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
