-- Per order id: its lines as recorded, its valid lines as recorded, and its valid lines repriced.
SELECT
    service_order_id,
    sum(line_total::DECIMAL(18, 2)) AS recorded_sum,
    sum(line_total::DECIMAL(18, 2)) FILTER (quantity > 0 AND unit_price > 0) AS valid_recorded_sum,
    sum(quantity * unit_price::DECIMAL(28, 2)) FILTER (quantity > 0 AND unit_price > 0) AS valid_sum,
    bool_or(quantity <= 0 OR unit_price <= 0) AS has_invalid_line
FROM raw_service_line_items
GROUP BY service_order_id
