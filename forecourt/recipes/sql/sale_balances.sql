SELECT transaction_id, sale_price AS recorded_total, coalesce(paid, 0)::DOUBLE AS calculated_total,
    gap::DOUBLE AS total_variance, abs(gap) <= 0.01 AS totals_reconcile
FROM sale_payment_sums
