SELECT service_order_id, total_amount AS recorded_total, lines::DOUBLE AS calculated_total,
    gap::DOUBLE AS total_variance, gap BETWEEN -0.01 AND 0.01 AS totals_reconcile
FROM (
    SELECT *, coalesce(recorded_sum, 0) AS lines, total_amount::DECIMAL(18, 2) - lines AS gap
    FROM raw_service_orders
    LEFT JOIN order_line_sums USING (service_order_id)
)
