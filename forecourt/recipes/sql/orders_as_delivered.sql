SELECT * FROM raw_service_orders
