SELECT
    v.* EXCLUDE (status, title_status, dealership_id),
    actual_sale_status AS status, recorded_status AS recorded_status_raw, status_matches, title_status, dealership_id,
    NOT (cost <= 0 OR list_price <= 0 OR list_price < cost) AS is_valid_pricing,
    holders > 1 AS is_duplicate_vin
FROM stg_vehicles v
JOIN int_vehicle_sale_status USING (vehicle_id)
JOIN (SELECT vin, count(*) AS holders FROM stg_vehicles GROUP BY vin) h ON h.vin IS NOT DISTINCT FROM v.vin
