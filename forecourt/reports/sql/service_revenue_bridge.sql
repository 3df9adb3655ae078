SELECT date_trunc('month', started_at)::DATE AS service_month, dealership_id,
    sum(header)::DOUBLE AS recorded_revenue,
    sum(if(kept, 0, -header))::DOUBLE AS dropped_order_effect,
    sum(if(kept, all_lines - header, 0))::DOUBLE AS header_effect,
    sum(if(kept, valid_lines - all_lines, 0))::DOUBLE AS invalid_line_effect,
    sum(if(kept, repriced - valid_lines, 0))::DOUBLE AS arithmetic_effect,
    sum(if(kept, repriced, 0))::DOUBLE AS mart_revenue
FROM (
    SELECT started_at, dealership_id, technician_id IN (SELECT technician_id FROM raw_technicians) AS kept,
        coalesce(total_amount, 0)::DECIMAL(18, 2) AS header, coalesce(recorded_sum, 0) AS all_lines,
        coalesce(valid_recorded_sum, 0) AS valid_lines, coalesce(valid_sum, 0) AS repriced
    FROM raw_service_orders
    LEFT JOIN order_line_sums USING (service_order_id)
    WHERE status = 'completed'
)
GROUP BY ALL
