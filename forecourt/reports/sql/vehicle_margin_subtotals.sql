SELECT CASE grouping(s.dealership_id, make) WHEN 0 THEN 'make' WHEN 1 THEN 'dealership' ELSE 'total' END AS level,
    s.dealership_id, make, count(*) AS vehicles_sold, sum(price)::DOUBLE AS revenue,
    sum(price - cost::DECIMAL(18, 2))::DOUBLE AS gross_margin,
    avg((sale_date - acquisition_date)::DOUBLE) FILTER (sale_date >= acquisition_date) AS avg_days_to_sell
FROM completed_sales s
JOIN dim_vehicles USING (vehicle_id)
WHERE is_valid_pricing
GROUP BY ROLLUP (s.dealership_id, make)
HAVING vehicles_sold > 0
