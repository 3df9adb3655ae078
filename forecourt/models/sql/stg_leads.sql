SELECT * REPLACE (
    if(customer_id = '', NULL, customer_id)::BIGINT AS customer_id,
    regexp_replace(lower(trim(source_channel)), '^referal$', 'referral') AS source_channel
)
FROM raw_leads
