SELECT * FROM stg_service_line_items WHERE part_id IS NULL AND line_type IS DISTINCT FROM 'labor'
