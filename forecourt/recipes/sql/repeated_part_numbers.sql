SELECT part_number, count(part_number) AS n_records FROM stg_parts GROUP BY ALL HAVING n_records > 1
