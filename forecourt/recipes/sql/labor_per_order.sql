SELECT service_order_id, sum(line_total::DECIMAL(18, 2))::DOUBLE AS labor_total
FROM stg_service_line_items
WHERE line_type = 'labor'
GROUP BY ALL
