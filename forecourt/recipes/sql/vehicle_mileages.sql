SELECT vehicle_id, if(mileage = '', NULL, regexp_replace(mileage, '\D', '', 'g'))::INTEGER AS mileage FROM raw_vehicles
