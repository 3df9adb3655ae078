SELECT line_item_id, service_order_id, line_total
FROM raw_service_line_items
JOIN raw_service_orders USING (service_order_id)
JOIN raw_dealerships USING (dealership_id)
