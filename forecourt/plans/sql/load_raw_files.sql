SELECT table_name, column_name,
    CASE type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type)
    END AS data_type,
    count(*) AS row_count,
    count(*) - count(nullif(value, '')) AS null_count,
    count(DISTINCT nullif(value, '')) AS distinct_count,
    if(type = 'VARCHAR', coalesce(sum(length(value)), 0), NULL)::BIGINT AS total_chars
FROM raw_cells
GROUP BY table_name, column_name, type
