-- A row's own values never change, so only its place in a group of likely duplicates can.
WITH earlier AS (
    SELECT customer_id, min(customer_id) OVER contact AS old_id, count(*) OVER contact > 1 AS old_flag
    FROM (
        SELECT DISTINCT ON (kept_id) * FROM customer_entries WHERE created_at < DATE '2025-07-01' ORDER BY customer_id
    )
    WINDOW contact AS (
        PARTITION BY regexp_replace(regexp_replace(phone, '\D', '', 'g'), '^1(\d{10})$', '\1'), address, city, zip
    )
)
SELECT customer_id,
    CASE
        WHEN old_id IS NULL THEN 'inserted'
        WHEN canonical_customer_id IS NULL THEN 'deleted'
        WHEN old_id = canonical_customer_id AND old_flag = is_likely_duplicate THEN 'unchanged'
        ELSE 'updated'
    END AS change_type,
    canonical_customer_id, is_likely_duplicate
FROM earlier
FULL JOIN dim_customers USING (customer_id)
