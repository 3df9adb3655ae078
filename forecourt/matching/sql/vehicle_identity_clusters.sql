WITH RECURSIVE units AS (
    SELECT * FROM stg_vehicles WHERE length(vin) = 17 AND vin <> repeat(vin[1], 17) AND regexp_matches(vin, '[0-9]')
),
links AS (
    SELECT a.vehicle_id AS here, b.vehicle_id AS there
    FROM units a
    JOIN units b
        ON a.acquisition_date IS NOT DISTINCT FROM b.acquisition_date
        AND a.model_year IS NOT DISTINCT FROM b.model_year
        AND a.mileage IS NOT DISTINCT FROM b.mileage
    WHERE len([i FOR i IN range(1, 18) IF a.vin[i] <> b.vin[i]]) <= 1
),
reached AS (
    SELECT vehicle_id, vehicle_id AS here FROM units
    UNION
    SELECT vehicle_id, there FROM reached JOIN links USING (here)
)
SELECT vehicle_id, min(here) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY vehicle_id
HAVING cluster_size > 1
