SELECT customer_id,
    CASE
        WHEN contains(typed_date, '0000') THEN NULL
        WHEN regexp_full_match(typed_date, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?')
            THEN try_strptime(typed_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE
    END AS date_of_birth
FROM (SELECT customer_id, trim(date_of_birth) AS typed_date FROM raw_customers)
