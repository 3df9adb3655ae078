SELECT customer_id, email, count(*) OVER (PARTITION BY email) > 1 AS is_shared
FROM (SELECT customer_id, lower(trim(email)) AS email FROM raw_customers)
WHERE regexp_matches(email, '[^\x20\x09-\x0D]')
