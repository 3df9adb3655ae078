SELECT *
FROM (
    SELECT 'dim_customers' AS model_name, customer_id AS row_id, phone FROM dim_customers
    UNION ALL SELECT 'dim_salespeople', salesperson_id, phone FROM dim_salespeople
    UNION ALL SELECT 'dim_dealerships', dealership_id, phone FROM dim_dealerships
)
WHERE length(phone) <> 10
