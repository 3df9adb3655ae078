SELECT
    dealership_id, name AS dealership_name, address, city, coalesce(state_code, upper(trim(state))) AS state, zip,
    regexp_replace(regexp_replace(phone, '\D', '', 'g'), '^1(\d{10})$', '\1') AS phone, region
FROM raw_dealerships
LEFT JOIN state_names ON state_name = upper(trim(state))
