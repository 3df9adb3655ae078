SELECT lead_id, source_channel FROM stg_leads
