SELECT * REPLACE (regexp_replace(upper(translate(part_number, ' -', '')), '^([A-Z]+)(\d+)$', '\1-\2') AS part_number)
FROM raw_parts
