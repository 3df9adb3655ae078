SELECT *, total_amount::DECIMAL(18, 2) AS price FROM fct_service_orders WHERE status = 'completed'
