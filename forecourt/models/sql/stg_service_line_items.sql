SELECT * REPLACE (if(part_id = '', NULL, part_id)::BIGINT AS part_id, lower(trim(line_type)) AS line_type)
FROM raw_service_line_items
