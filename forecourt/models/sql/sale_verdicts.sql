-- Every staged sale with the first reason for dropping it, or a null reason if it is kept.
SELECT *,
    CASE
        WHEN (sale_price > 0) IS NOT TRUE THEN 'bad_price'
        WHEN transaction_id <> first_id THEN 'double_booked'
        WHEN (customer_id IN (SELECT customer_id FROM stg_customers)) IS NOT TRUE THEN 'unknown_customer'
        WHEN (vehicle_id IN (SELECT vehicle_id FROM stg_vehicles)) IS NOT TRUE THEN 'unknown_vehicle'
    END AS reason
FROM (
    SELECT *, min(transaction_id) FILTER (sale_price > 0) OVER same_booking AS first_id
    FROM stg_sales_transactions
    WINDOW same_booking AS (PARTITION BY vehicle_id, customer_id, sale_date)
)
