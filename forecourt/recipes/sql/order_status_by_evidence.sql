SELECT service_order_id, status, completed_at IS NOT NULL AS has_ended,
    if(has_ended, 'completed', if(status = 'completed', 'in_progress', status)) AS actual_status,
    if(has_ended, status = 'completed', status <> 'completed') AS status_matches
FROM stg_service_orders
