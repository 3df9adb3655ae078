SELECT line_item_id, quantity, unit_price, line_total, due::DOUBLE AS expected_line_total
FROM (SELECT *, quantity * unit_price::DECIMAL(28, 2) AS due FROM raw_service_line_items)
WHERE line_total::DECIMAL(18, 2) NOT BETWEEN due - 0.01 AND due + 0.01
