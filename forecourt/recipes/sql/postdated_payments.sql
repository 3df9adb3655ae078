SELECT * FROM raw_payments WHERE payment_date > DATE '2026-01-01'
