SELECT customer_id, last_name, first_name, email_cleaned AS email, address, city, state, zip FROM stg_customers
