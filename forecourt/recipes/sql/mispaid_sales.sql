SELECT transaction_id, sale_price, paid::DOUBLE AS total_paid, gap::DOUBLE AS variance
FROM sale_payment_sums
WHERE paid IS NOT NULL AND abs(gap) > 50
