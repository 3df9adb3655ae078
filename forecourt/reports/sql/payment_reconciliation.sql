SELECT reference_type, reference_id, payments AS payment_count, received::DOUBLE AS total_paid,
    billed::DOUBLE AS reference_total, (billed - received)::DOUBLE AS balance,
    CASE
        WHEN billed IS NULL THEN 'orphan'
        WHEN payments = 0 AND billed > 0 THEN 'unpaid'
        WHEN billed - received < -50 THEN 'overpaid'
        WHEN billed - received > 50 THEN 'underpaid'
        ELSE 'settled'
    END AS outcome
FROM (
    SELECT reference_type, reference_id, billed, status, coalesce(n, 0) AS payments, coalesce(total, 0) AS received
    FROM (SELECT reference_type, reference_id, count(*) AS n, sum(paid) AS total FROM distinct_payments GROUP BY ALL)
    FULL JOIN bills USING (reference_type, reference_id)
)
WHERE payments > 0 OR status = 'completed'
