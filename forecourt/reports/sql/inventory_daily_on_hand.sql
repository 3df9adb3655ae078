SELECT d.dealership_id, stock_date, count(vehicle_id) AS units,
    count(*) FILTER (stock_date - acquisition_date > 90) AS aged_units,
    coalesce(sum(list_price::DECIMAL(18, 2)), 0)::DOUBLE AS list_value
FROM (
    SELECT dealership_id,
        unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS stock_date
    FROM raw_dealerships
) d
LEFT JOIN (
    SELECT *, (
        SELECT coalesce(min(sale_date), DATE '9999-12-31')
        FROM raw_sales_transactions s
        WHERE s.vehicle_id = v.vehicle_id AND sale_status = 'completed'
    ) AS left_on
    FROM stg_vehicles v
) stays ON stays.dealership_id = d.dealership_id AND acquisition_date <= stock_date AND stock_date < left_on
GROUP BY ALL
