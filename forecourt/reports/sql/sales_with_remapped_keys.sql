SELECT DISTINCT ON (v.kept_id, c.kept_id, sale_date)
    transaction_id, v.kept_id AS vehicle_id, c.kept_id AS customer_id, sale_date, sale_price, sale_status,
    v.kept_id <> s.vehicle_id OR c.kept_id <> s.customer_id AS was_remapped
FROM raw_sales_transactions s
JOIN customer_entries c USING (customer_id)
JOIN vehicle_entries v USING (vehicle_id)
WHERE sale_price > 0
ORDER BY transaction_id
