SELECT * EXCLUDE (typed_time) REPLACE (
    if(vehicle_id = '', NULL, vehicle_id)::BIGINT AS vehicle_id,
    if(typed_time LIKE '0000%', NULL, try_cast(typed_time AS TIMESTAMP)) AS completed_at
)
FROM (
    SELECT *, regexp_extract(
        completed_at, '^[[:space:]]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?)[[:space:]]*$', 1
    ) AS typed_time
    FROM raw_service_orders
)
