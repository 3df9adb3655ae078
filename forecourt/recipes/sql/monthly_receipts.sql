SELECT month, method, row_count, cents::DOUBLE / 100 AS total,
    (sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)))::DOUBLE / 100 AS average
FROM (
    SELECT date_trunc('month', payment_date)::DATE AS month, method, count(*) AS row_count, count(amount) AS amounts,
        (100 * sum(amount::DECIMAL(18, 2)))::HUGEINT AS cents
    FROM raw_payments
    GROUP BY ALL
)
