WITH masks AS (
    SELECT *, vin[:differs_at - 1] || vin[differs_at + 1:] AS rest
    FROM (
        SELECT vin, min(vehicle_id) AS vehicle_id, unnest(range(1, 18))::INTEGER AS differs_at
        FROM raw_vehicles
        WHERE length(vin) = 17
        GROUP BY vin
    )
)
SELECT a.vin AS vin_a, b.vin AS vin_b, differs_at, a.vehicle_id AS vehicle_id_a, b.vehicle_id AS vehicle_id_b
FROM masks a
JOIN masks b USING (differs_at, rest)
WHERE a.vin < b.vin
