SELECT state AS raw_state, coalesce(state_code, upper(trim(state))) AS clean_state,
    count(*) AS raw_count, count(*) FILTER (customer_id = kept_id) AS mart_count
FROM customer_entries
LEFT JOIN state_names ON state_name = upper(trim(state))
GROUP BY ALL
