-- Every raw vehicle with the id that survives among its re-entries.
SELECT *, min(vehicle_id) OVER same_entry AS kept_id
FROM raw_vehicles
WINDOW same_entry AS (PARTITION BY vin, make, model, model_year, acquisition_date, dealership_id)
