SELECT service_order_id, completed_at FROM stg_service_orders
