WITH RECURSIVE held AS (
    SELECT *
    FROM (
        SELECT customer_id, ['phone', phone] AS identifier FROM stg_customers WHERE length(phone) = 10
        UNION ALL
        SELECT customer_id, ['email', email_cleaned] FROM stg_customers WHERE is_valid_email
        UNION ALL
        SELECT customer_id, [address, city, zip] FROM stg_customers WHERE address || city || zip IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY identifier) <= 20
),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM held a JOIN held b USING (identifier)
),
reached AS (
    SELECT customer_id, customer_id AS here FROM stg_customers
    UNION
    SELECT customer_id, there FROM reached JOIN links USING (here)
)
SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
