SELECT DISTINCT *, amount::DECIMAL(18, 2) AS paid FROM raw_payments
