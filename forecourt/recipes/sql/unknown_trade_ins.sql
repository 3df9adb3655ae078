SELECT s.*
FROM stg_sales_transactions s
ANTI JOIN stg_vehicles v ON v.vehicle_id = s.trade_in_vehicle_id
WHERE trade_in_vehicle_id IS NOT NULL
