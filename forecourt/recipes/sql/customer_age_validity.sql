SELECT *, date_of_birth BETWEEN DATE '1926-01-01' AND DATE '2010-12-31' AS is_valid_date_of_birth
FROM customer_birth_dates
