SELECT min(lead_id) AS enquiry_id, customer_id, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS lead_count, bool_or(converted_flag) AS converted
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY created_at, lead_id) AS number
    FROM (
        SELECT *,
            customer_id IS NULL OR (created_at <= lag(created_at) OVER in_order + INTERVAL 1 HOUR) IS NOT TRUE AS opens
        FROM (SELECT DISTINCT * FROM stg_leads)
        WINDOW in_order AS (PARTITION BY customer_id ORDER BY created_at, lead_id)
    )
)
GROUP BY customer_id, number
