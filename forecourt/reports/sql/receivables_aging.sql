SELECT dealership_id, reference_type,
    CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_bucket,
    count(*) AS open_bills, sum(owed)::DOUBLE AS open_amount
FROM (
    SELECT *, DATE '2026-01-01' - bill_date AS age, billed - (
        SELECT coalesce(sum(paid), 0)
        FROM distinct_payments p
        WHERE p.reference_type = b.reference_type AND p.reference_id = b.reference_id
            AND payment_date <= DATE '2026-01-01'
    ) AS owed
    FROM bills b
    WHERE status = 'completed'
)
WHERE age >= 0 AND owed > 0
GROUP BY ALL
