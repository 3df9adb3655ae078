SELECT service_order_id, started_at, date_trunc('month', started_at)::DATE AS service_month FROM raw_service_orders
