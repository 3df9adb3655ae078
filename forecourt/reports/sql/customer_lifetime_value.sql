SELECT canonical_customer_id, count(DISTINCT customer_id) AS record_count,
    count(*) FILTER (kind = 'sale') AS sales_count, count(*) FILTER (kind = 'service') AS service_count,
    sum(if(kind = 'sale', price, 0))::DOUBLE AS sales_revenue,
    sum(if(kind = 'service', price, 0))::DOUBLE AS service_revenue,
    coalesce(sum(price), 0)::DOUBLE AS lifetime_value, max(day) AS last_activity
FROM dim_customers
LEFT JOIN completed_activity USING (customer_id)
GROUP BY ALL
