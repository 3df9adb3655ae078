SELECT * EXCLUDE (kept_id) REPLACE (
    if(lower(make) = 'toyata', 'Toyota', upper(trim(make)[1]) || lower(trim(make)[2:])) AS make,
    if(mileage = '', NULL, regexp_replace(mileage, '\D', '', 'g'))::INTEGER AS mileage,
    if(trim(title_status) = '', NULL, lower(trim(title_status))) AS title_status
)
FROM vehicle_entries
WHERE vehicle_id = kept_id
