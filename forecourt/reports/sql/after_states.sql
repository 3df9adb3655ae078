SELECT state, count(*) AS customer_count FROM dim_customers GROUP BY ALL
