SELECT campaign_name, count(DISTINCT lead_id) AS lead_count FROM raw_leads GROUP BY ALL
