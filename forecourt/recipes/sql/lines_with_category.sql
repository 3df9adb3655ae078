SELECT line_item_id, part_id, coalesce(category, 'none') AS category
FROM stg_service_line_items
LEFT JOIN raw_parts USING (part_id)
