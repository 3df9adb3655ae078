SELECT customer_id, phone FROM raw_customers
