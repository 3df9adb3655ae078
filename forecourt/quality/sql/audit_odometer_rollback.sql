SELECT *, highest_earlier_reading::BIGINT - odometer_reading AS rollback_miles
FROM (
    SELECT service_order_id, vehicle_id, started_at, odometer_reading,
        max(odometer_reading) OVER (
            PARTITION BY vehicle_id ORDER BY epoch_us(started_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS highest_earlier_reading
    FROM stg_service_orders SEMI JOIN raw_vehicles USING (vehicle_id)
    WHERE started_at IS NOT NULL
)
WHERE odometer_reading < highest_earlier_reading
