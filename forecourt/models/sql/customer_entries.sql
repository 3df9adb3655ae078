-- Every raw customer with the id that survives among its re-entries.
SELECT *, min(customer_id) OVER same_entry AS kept_id
FROM raw_customers
WINDOW same_entry AS (PARTITION BY first_name, last_name, phone, address, city, state, zip, date_of_birth)
