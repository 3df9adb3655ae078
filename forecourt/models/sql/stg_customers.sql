SELECT *, 2026 - year(date_of_birth) BETWEEN 16 AND 100 AS is_valid_date_of_birth
FROM (
    SELECT
        customer_id, first_name, last_name,
        if(email = '', NULL, lower(trim(email))) AS email_cleaned,
        email AS email_raw,
        regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+') IS TRUE AS is_valid_email,
        regexp_replace(regexp_replace(phone, '\D', '', 'g'), '^1(\d{10})$', '\1') AS phone,
        address, city, coalesce(state_code, upper(trim(state))) AS state, zip,
        CASE
            WHEN contains(typed_date, '0000') THEN NULL
            WHEN regexp_full_match(typed_date, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?')
                THEN try_strptime(typed_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE
        END AS date_of_birth,
        created_at
    FROM (SELECT *, trim(date_of_birth) AS typed_date FROM customer_entries WHERE customer_id = kept_id)
    LEFT JOIN state_names ON state_name = upper(trim(state))
)
