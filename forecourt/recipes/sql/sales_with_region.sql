SELECT transaction_id, dealership_id, sale_price, name AS dealership_name, region
FROM raw_sales_transactions
JOIN raw_dealerships USING (dealership_id)
