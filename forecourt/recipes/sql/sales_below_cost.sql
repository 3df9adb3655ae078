SELECT transaction_id, vehicle_id, sale_price, cost
FROM raw_sales_transactions
JOIN raw_vehicles USING (vehicle_id)
WHERE sale_price < cost
