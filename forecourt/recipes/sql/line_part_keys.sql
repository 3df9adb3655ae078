SELECT line_item_id, part_id FROM stg_service_line_items
