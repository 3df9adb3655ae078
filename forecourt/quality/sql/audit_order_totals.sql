SELECT layer, service_order_id, total_amount, lines::DOUBLE AS line_item_sum,
    (total_amount::DECIMAL(18, 2) - lines)::DOUBLE AS variance
FROM (
    SELECT 'staging' AS layer, service_order_id, total_amount, recorded_sum AS lines
    FROM raw_service_orders JOIN order_line_sums USING (service_order_id)
    UNION ALL
    SELECT 'mart', service_order_id, total_amount, (
        SELECT sum(line_total::DECIMAL(18, 2))
        FROM fct_service_line_items l
        WHERE l.service_order_id = o.service_order_id AND is_valid_line
    )
    FROM fct_service_orders o
)
WHERE total_amount::DECIMAL(18, 2) NOT BETWEEN lines - 0.01 AND lines + 0.01
