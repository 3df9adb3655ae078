SELECT vehicle_id, title_status, condition, status
FROM dim_vehicles
WHERE (title_status, condition, status) = ('salvage', 'certified', 'in_stock')
