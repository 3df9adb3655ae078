SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_vehicles' AS model_name, 'title_status' AS column_name, title_status AS value
    FROM stg_vehicles WHERE title_status NOT IN ('clean', 'salvage', 'rebuilt')
    UNION ALL
    SELECT 'stg_sales_transactions', 'financing_type', financing_type
    FROM stg_sales_transactions WHERE financing_type NOT IN ('cash', 'finance', 'lease')
    UNION ALL
    SELECT 'stg_leads', 'source_channel', source_channel
    FROM stg_leads WHERE source_channel NOT IN ('web', 'walk-in', 'referral', 'phone', 'third_party_site')
    UNION ALL
    SELECT 'stg_service_line_items', 'line_type', line_type
    FROM stg_service_line_items WHERE line_type NOT IN ('part', 'labor')
    UNION ALL
    SELECT 'stg_customers', 'is_valid_email', 'false'
    FROM stg_customers WHERE email_cleaned IS NOT NULL AND NOT is_valid_email
)
GROUP BY ALL
