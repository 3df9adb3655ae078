SELECT vehicle_id, if(lower(make) = 'toyata', 'Toyota', upper(trim(make)[1]) || lower(trim(make)[2:])) AS make
FROM raw_vehicles
