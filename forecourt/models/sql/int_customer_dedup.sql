SELECT unnest(list(customer_id)) AS customer_id, min(customer_id) AS canonical_customer_id,
    count(*) > 1 AS is_likely_duplicate
FROM stg_customers
GROUP BY phone, address, city, zip
