SELECT
    o.service_order_id, vehicle_id, customer_id, technician_id, dealership_id, started_at,
    if(o.completed_at < started_at, NULL, o.completed_at) AS completed_at,
    o.completed_at < started_at AS has_timestamp_anomaly,
    odometer_reading, status, coalesce(valid_sum, 0)::DOUBLE AS total_amount,
    o.total_amount AS recorded_total_amount_raw
FROM stg_service_orders o
LEFT JOIN order_line_sums USING (service_order_id)
WHERE technician_id IN (SELECT technician_id FROM raw_technicians)
