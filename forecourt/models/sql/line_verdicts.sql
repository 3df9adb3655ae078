-- Every staged line with the reason for dropping it, or a null reason if it is kept.
SELECT l.*,
    CASE
        WHEN o.service_order_id IS NULL THEN 'unknown_order'
        WHEN (o.technician_id IN (SELECT technician_id FROM raw_technicians)) IS NOT TRUE THEN 'order_dropped'
    END AS reason
FROM stg_service_line_items l
LEFT JOIN raw_service_orders o ON o.service_order_id = l.service_order_id
