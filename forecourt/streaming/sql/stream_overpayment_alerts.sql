SELECT reference_type, reference_id, count(*) AS payment_count, sum(paid)::DOUBLE AS total_paid,
    billed::DOUBLE AS reference_total
FROM distinct_payments
JOIN bills USING (reference_type, reference_id)
GROUP BY reference_type, reference_id, billed
HAVING sum(paid) - billed > 50
