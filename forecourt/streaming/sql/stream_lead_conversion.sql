SELECT created_at::DATE AS lead_date, source_channel, count(*) AS lead_count,
    count(*) - count(customer_id) AS anonymous_count, count(*) FILTER (converted_flag) AS converted_count,
    converted_count / nullif(count(converted_flag), 0) AS conversion_rate
FROM (SELECT DISTINCT * FROM stg_leads)
GROUP BY lead_date, source_channel
