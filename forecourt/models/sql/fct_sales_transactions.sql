SELECT * EXCLUDE (first_id, reason) REPLACE (
    (SELECT v.vehicle_id FROM stg_vehicles v WHERE v.vehicle_id = s.trade_in_vehicle_id) AS trade_in_vehicle_id
)
FROM sale_verdicts s
WHERE reason IS NULL
