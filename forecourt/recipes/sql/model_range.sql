SELECT DISTINCT make, model, "trim" FROM stg_vehicles
