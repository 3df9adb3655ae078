SELECT line_item_id, quantity, unit_price, (quantity * unit_price::DECIMAL(28, 2))::DOUBLE AS line_total
FROM raw_service_line_items
