SELECT 'stg_payments.' || name AS check_name, 'stg_payments' AS model_name, severity, failures,
    if(failures = 0, 'pass', severity) AS status
FROM (VALUES
    ('payment_id.unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM raw_payments GROUP BY payment_id HAVING count(*) > 1))),
    ('reference_id.not_null', 'error', (SELECT count(*) - count(reference_id) FROM raw_payments)),
    ('reference_type.accepted_values', 'error',
        (SELECT count(DISTINCT reference_type) FROM raw_payments WHERE reference_type NOT IN ('sale', 'service'))),
    ('amount.positive_value', 'warn', (SELECT count(*) FROM raw_payments WHERE amount <= 0)),
    ('payment_date.no_future_date', 'warn', (SELECT count(*) FROM postdated_payments))
) AS counted (name, severity, failures)
