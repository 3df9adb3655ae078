SELECT date_trunc('month', started_at)::DATE AS service_month, dealership_id, count(*) AS order_count,
    count(*) FILTER (unstaffed) AS unknown_technician, count(*) FILTER (reversed) AS reversed_interval,
    count(*) FILTER (mismatched) AS total_mismatch, count(*) FILTER (invalid) AS invalid_line,
    count(*) FILTER (NOT (unstaffed OR reversed OR mismatched OR invalid)) / count(*) AS clean_share
FROM (
    SELECT started_at, dealership_id,
        (technician_id IN (SELECT technician_id FROM raw_technicians)) IS NOT TRUE AS unstaffed,
        (completed_at < started_at) IS TRUE AS reversed,
        (abs(total_amount::DECIMAL(18, 2) - coalesce(recorded_sum, 0)) > 0.01) IS TRUE AS mismatched,
        has_invalid_line IS TRUE AS invalid
    FROM stg_service_orders
    LEFT JOIN order_line_sums USING (service_order_id)
)
GROUP BY ALL
