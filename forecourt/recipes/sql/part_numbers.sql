SELECT part_id, part_number FROM stg_parts
