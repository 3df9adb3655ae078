SELECT customer_id, if(email = '', NULL, lower(trim(email))) AS email FROM raw_customers
