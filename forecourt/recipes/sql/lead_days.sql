SELECT lead_id, created_at::DATE AS created_at FROM raw_leads
