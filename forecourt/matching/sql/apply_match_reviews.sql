WITH RECURSIVE standing AS (
    SELECT least(a.kept_id, b.kept_id) AS low, greatest(a.kept_id, b.kept_id) AS high, same_person
    FROM match_reviews
    JOIN customer_entries a ON a.customer_id = customer_id_a
    JOIN customer_entries b ON b.customer_id = customer_id_b
    WHERE same_person IS NOT NULL AND a.kept_id <> b.kept_id
    QUALIFY row_number() OVER (PARTITION BY low, high ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
),
links AS (
    SELECT unnest([low, high]) AS here, unnest([high, low]) AS there FROM standing WHERE same_person
),
reached AS (
    SELECT customer_id, customer_id AS here FROM stg_customers
    UNION
    SELECT customer_id, there FROM reached JOIN links USING (here)
),
contradicted AS (
    SELECT a.customer_id
    FROM standing
    JOIN reached a ON a.here = low
    JOIN reached b ON b.here = high AND b.customer_id = a.customer_id
    WHERE NOT same_person
),
mapped AS (
    SELECT
        customer_id,
        min(here) AS group_id,
        CASE
            WHEN count(*) = 1 THEN 'single'
            WHEN customer_id IN (SELECT customer_id FROM contradicted) THEN 'conflict'
            ELSE 'merged'
        END AS outcome
    FROM reached
    GROUP BY customer_id
),
mastered AS (
    SELECT *, if(outcome = 'merged', group_id, customer_id) AS master_customer_id FROM mapped
)
SELECT
    mastered.*,
    if(master_customer_id = customer_id, 0, coalesce(sales, 0)) AS sales_moved,
    if(master_customer_id = customer_id, 0, coalesce(orders, 0)) AS orders_moved
FROM mastered
LEFT JOIN (SELECT customer_id, count(*) AS sales FROM fct_sales_transactions GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS orders FROM fct_service_orders GROUP BY ALL) USING (customer_id)
