SELECT layer, regexp_replace(phone, '\d', '9', 'g') AS shape, count(*) AS customer_count, min(phone) AS example
FROM (SELECT 'raw' AS layer, phone FROM raw_customers UNION ALL SELECT 'mart', phone FROM dim_customers)
GROUP BY ALL
