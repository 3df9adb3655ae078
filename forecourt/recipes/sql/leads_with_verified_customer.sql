SELECT l.* REPLACE (c.customer_id AS customer_id)
FROM stg_leads l
LEFT JOIN stg_customers c ON c.customer_id = l.customer_id
