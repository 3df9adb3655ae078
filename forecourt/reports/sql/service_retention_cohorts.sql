SELECT *, returning_customers / cohort_size AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', started_at))::INTEGER AS months_since,
        cohort_size, count(DISTINCT customer_id) AS returning_customers
    FROM (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (
            SELECT customer_id, min(sale_date) AS bought, date_trunc('month', min(sale_date))::DATE AS cohort_month
            FROM completed_sales
            GROUP BY customer_id
        )
    )
    JOIN completed_orders USING (customer_id)
    WHERE started_at >= bought
    GROUP BY ALL
)
