SELECT customer_id, nullif(COLUMNS(* EXCLUDE (customer_id, created_at)), ''), created_at FROM raw_customers
