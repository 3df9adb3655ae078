SELECT reference_type, reference_id, sum(amount::DECIMAL(18, 2))::DOUBLE AS total_paid,
    billed::DOUBLE AS reference_total
FROM raw_payments
JOIN bills USING (reference_type, reference_id)
GROUP BY reference_type, reference_id, billed
HAVING sum(amount::DECIMAL(18, 2)) - billed > 50
