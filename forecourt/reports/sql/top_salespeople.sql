SELECT dealership_id, sale_year, salesperson_id, rank() OVER (league ORDER BY revenue DESC)::INTEGER AS place,
    vehicles_sold, revenue::DOUBLE AS total_revenue,
    (100 * revenue)::BIGINT / (100 * sum(revenue) OVER league)::BIGINT AS revenue_share
FROM (
    SELECT dealership_id, year(sale_date)::INTEGER AS sale_year, salesperson_id,
        count(*) AS vehicles_sold, sum(price) AS revenue
    FROM completed_sales SEMI JOIN raw_salespeople USING (salesperson_id)
    WHERE sale_date IS NOT NULL AND dealership_id IS NOT NULL
    GROUP BY ALL
)
WINDOW league AS (PARTITION BY dealership_id, sale_year)
QUALIFY place <= 3
