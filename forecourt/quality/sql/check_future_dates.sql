SELECT *
FROM (
    SELECT 'stg_sales_transactions' AS model_name, 'sale_date' AS column_name, transaction_id AS row_id,
        sale_date::TIMESTAMP AS value
    FROM stg_sales_transactions
    UNION ALL SELECT 'stg_payments', 'payment_date', payment_id, payment_date FROM stg_payments
    UNION ALL SELECT 'stg_leads', 'created_at', lead_id, created_at FROM stg_leads
    UNION ALL SELECT 'stg_customers', 'date_of_birth', customer_id, date_of_birth FROM stg_customers
)
WHERE value > TIMESTAMP '2026-01-01 00:00:00'
