SELECT min(line_item_id) AS line_item_id, * EXCLUDE (line_item_id) FROM stg_service_line_items GROUP BY ALL
