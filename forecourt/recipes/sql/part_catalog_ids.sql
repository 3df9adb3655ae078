SELECT part_id, part_number, min(part_id) OVER (PARTITION BY part_number) AS catalog_id FROM stg_parts
