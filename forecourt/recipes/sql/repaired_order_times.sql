SELECT service_order_id, started_at, if(o.completed_at < started_at, NULL, o.completed_at) AS completed_at,
    o.completed_at < started_at AS has_timestamp_anomaly
FROM stg_service_orders o
