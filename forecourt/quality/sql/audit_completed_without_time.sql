SELECT r.service_order_id, r.dealership_id, r.started_at, r.completed_at AS completed_at_raw,
    CASE
        WHEN r.completed_at IS NULL OR r.completed_at = '' THEN 'missing'
        WHEN s.completed_at IS NULL THEN 'unreadable'
        WHEN s.completed_at < s.started_at THEN 'before_start'
    END AS reason
FROM raw_service_orders r
JOIN stg_service_orders s USING (service_order_id)
WHERE r.status = 'completed' AND reason IS NOT NULL
