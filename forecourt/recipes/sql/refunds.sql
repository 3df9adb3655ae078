SELECT * FROM raw_payments WHERE amount < 0
