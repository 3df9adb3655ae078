SELECT * FROM stg_leads WHERE created_at IS NULL
