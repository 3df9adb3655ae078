SELECT customer_id, coalesce(state_code, upper(trim(state))) AS state
FROM raw_customers
LEFT JOIN state_names ON state_name = upper(trim(state))
