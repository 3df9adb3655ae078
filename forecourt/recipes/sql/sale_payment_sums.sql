SELECT transaction_id, sale_price, sum(amount::DECIMAL(18, 2)) AS paid,
    sale_price::DECIMAL(18, 2) - coalesce(paid, 0) AS gap
FROM raw_sales_transactions
LEFT JOIN raw_payments ON reference_type = 'sale' AND reference_id = transaction_id
GROUP BY transaction_id, sale_price
