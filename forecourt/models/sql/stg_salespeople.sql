SELECT * REPLACE (regexp_replace(regexp_replace(phone, '\D', '', 'g'), '^1(\d{10})$', '\1') AS phone)
FROM raw_salespeople
