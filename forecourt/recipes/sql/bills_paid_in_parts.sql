SELECT reference_type, reference_id, count(*) AS row_count FROM raw_payments GROUP BY ALL HAVING row_count > 1
