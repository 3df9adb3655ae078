SELECT transaction_id, sale_date, acquisition_date
FROM fct_sales_transactions s
JOIN dim_vehicles v ON v.vehicle_id = s.vehicle_id AND sale_date < acquisition_date
