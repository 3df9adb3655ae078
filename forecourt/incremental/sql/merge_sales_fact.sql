-- A row's own values never change, so only whether its trade-in is known can.
WITH early_customers AS (
    SELECT min(customer_id) AS id FROM customer_entries WHERE created_at < DATE '2025-07-01' GROUP BY kept_id
),
early_vehicles AS (
    SELECT min(vehicle_id) AS id FROM vehicle_entries WHERE acquisition_date < DATE '2025-07-01' GROUP BY kept_id
),
earlier AS (
    SELECT transaction_id, true AS was_there,
        (SELECT id FROM early_vehicles WHERE id = trade_in_vehicle_id) AS old_trade_in
    FROM sale_verdicts
    WHERE sale_date < DATE '2025-07-01' AND transaction_id = first_id
        AND customer_id IN (SELECT id FROM early_customers) AND vehicle_id IN (SELECT id FROM early_vehicles)
)
SELECT transaction_id,
    CASE
        WHEN was_there IS NULL THEN 'inserted'
        WHEN sale_price IS NULL THEN 'deleted'
        WHEN old_trade_in IS DISTINCT FROM trade_in_vehicle_id THEN 'updated'
        ELSE 'unchanged'
    END AS change_type,
    vehicle_id, customer_id, sale_date, sale_price, trade_in_vehicle_id
FROM earlier
FULL JOIN fct_sales_transactions USING (transaction_id)
