SELECT customer_id, phone FROM dim_customers
