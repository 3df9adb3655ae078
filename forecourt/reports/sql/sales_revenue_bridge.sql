SELECT date_trunc('month', sale_date)::DATE AS sale_month, dealership_id,
    sum(price)::DOUBLE AS raw_revenue,
    sum(if(reason = 'bad_price', price, 0))::DOUBLE AS bad_price_amount,
    sum(if(reason = 'double_booked', price, 0))::DOUBLE AS double_booked_amount,
    sum(if(reason = 'unknown_customer', price, 0))::DOUBLE AS unknown_customer_amount,
    sum(if(reason = 'unknown_vehicle', price, 0))::DOUBLE AS unknown_vehicle_amount,
    sum(if(reason IS NULL, price, 0))::DOUBLE AS mart_revenue
FROM (SELECT *, coalesce(sale_price, 0)::DECIMAL(18, 2) AS price FROM sale_verdicts WHERE sale_status = 'completed')
GROUP BY ALL
