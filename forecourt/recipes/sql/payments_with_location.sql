SELECT *,
    CASE reference_type
        WHEN 'sale' THEN (SELECT dealership_id FROM raw_sales_transactions WHERE transaction_id = reference_id)
        WHEN 'service' THEN (SELECT dealership_id FROM raw_service_orders WHERE service_order_id = reference_id)
    END AS dealership_id
FROM raw_payments
