SELECT vehicle_id, status AS recorded_status,
    if(proven, 'sold', if(status = 'sold', 'in_stock', status)) AS actual_sale_status,
    if(proven, status = 'sold', status <> 'sold') AS status_matches
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM raw_sales_transactions s WHERE s.vehicle_id = v.vehicle_id AND s.sale_status = 'completed'
    ) AS proven
    FROM stg_vehicles v
)
