SELECT * FROM raw_service_orders SEMI JOIN raw_customers USING (customer_id)
