SELECT *, amount < 0 AS is_refund, reference_type IN ('sale', 'service') AS has_known_type FROM raw_payments
