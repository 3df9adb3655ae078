SELECT canonical_customer_id, count(*) AS record_count,
    string_agg(customer_id, ',' ORDER BY customer_id) AS member_ids,
    arg_min(first_name, recency) AS first_name,
    arg_min(last_name, recency) AS last_name,
    arg_min(email, recency) FILTER (is_valid_email) AS email,
    arg_min(date_of_birth, recency) FILTER (is_valid_date_of_birth) AS date_of_birth,
    min(created_at) AS first_created_at
FROM (
    SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, customer_id DESC) AS recency FROM dim_customers
)
GROUP BY canonical_customer_id
HAVING record_count BETWEEN 2 AND 20
