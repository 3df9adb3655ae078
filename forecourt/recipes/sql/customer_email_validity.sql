SELECT customer_id, email,
    regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+') IS TRUE AS is_valid_email
FROM raw_customers
