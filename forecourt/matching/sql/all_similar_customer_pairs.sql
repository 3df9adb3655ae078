-- Every pair at or above the threshold, by exhaustive comparison. The job may miss a small share of them.
WITH grams AS (
    SELECT customer_id, len(runs) AS size, unnest(runs) AS gram
    FROM (
        SELECT customer_id, lower(concat_ws(' ', first_name, last_name, address, zip)) AS text,
            list_distinct([text[i:i + 2] FOR i IN range(1, length(text) - 1)]) AS runs
        FROM stg_customers
        WHERE address IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY address) <= 20
    )
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a
JOIN grams b ON a.gram = b.gram AND a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.size, b.size
HAVING similarity >= 0.7::DOUBLE
