SELECT customer_id, EXISTS (
    SELECT 1 FROM raw_service_orders o WHERE o.customer_id = c.customer_id AND status IN ('open', 'in_progress')
) AS has_open_order
FROM raw_customers c
