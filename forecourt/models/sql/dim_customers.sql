SELECT customer_id, first_name, last_name, email_cleaned AS email, is_valid_email, phone, address, city, state, zip,
    date_of_birth, is_valid_date_of_birth, created_at, canonical_customer_id, is_likely_duplicate
FROM stg_customers
JOIN int_customer_dedup USING (customer_id)
