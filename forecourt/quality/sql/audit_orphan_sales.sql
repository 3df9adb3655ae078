SELECT 'staging' AS layer, transaction_id, vehicle_id
FROM stg_sales_transactions ANTI JOIN stg_vehicles USING (vehicle_id)
UNION ALL
SELECT 'mart', transaction_id, vehicle_id
FROM fct_sales_transactions ANTI JOIN dim_vehicles USING (vehicle_id)
