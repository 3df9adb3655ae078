WITH earned AS (
    SELECT *
    FROM (
        SELECT dealership_id, sale_month AS revenue_month, total_revenue::DECIMAL(18, 2) AS sales, 0 AS service
        FROM mart_sales_performance
        UNION ALL
        SELECT dealership_id, service_month, 0, total_service_revenue::DECIMAL(18, 2) FROM mart_service_revenue
    )
    SEMI JOIN raw_dealerships USING (dealership_id)
    WHERE revenue_month IS NOT NULL
),
series AS (
    SELECT dealership_id, revenue_month, coalesce(sum(sales), 0) AS sold, coalesce(sum(service), 0) AS serviced
    FROM (
        SELECT dealership_id, unnest((
            SELECT generate_series(min(revenue_month), max(revenue_month), INTERVAL 1 MONTH) FROM earned
        ))::DATE AS revenue_month
        FROM raw_dealerships
    )
    LEFT JOIN earned USING (dealership_id, revenue_month)
    GROUP BY ALL
)
SELECT dealership_id, revenue_month, sold::DOUBLE AS sales_revenue, serviced::DOUBLE AS service_revenue,
    (sold + serviced)::DOUBLE AS total_revenue,
    (sum(sold + serviced) OVER in_year)::DOUBLE AS year_to_date,
    (lag(sold + serviced, 12) OVER in_location)::DOUBLE AS prior_year_revenue
FROM series
WINDOW in_location AS (PARTITION BY dealership_id ORDER BY revenue_month),
    in_year AS (PARTITION BY dealership_id, year(revenue_month) ORDER BY revenue_month)
