SELECT payment_id, service_order_id, dealership_id, amount,
    (payment_date - started_at::DATE)::INTEGER AS days_after_start
FROM distinct_payments
JOIN raw_service_orders ON service_order_id = reference_id
WHERE reference_type = 'service' AND days_after_start BETWEEN 0 AND 30
