WITH RECURSIVE first_sales AS (
    SELECT DISTINCT ON (vehicle_id) vehicle_id, trade_in_vehicle_id, price FROM completed_sales ORDER BY transaction_id
),
walks AS (
    SELECT vehicle_id, [vehicle_id] AS path, trade_in_vehicle_id AS onward, price AS earned FROM first_sales
    UNION ALL
    SELECT w.vehicle_id, list_append(path, onward), s.trade_in_vehicle_id, earned + s.price
    FROM walks w
    JOIN first_sales s ON s.vehicle_id = onward
    WHERE NOT list_contains(path, onward)
)
SELECT vehicle_id, if(looped OR onward IS NULL, path[-1], onward) AS last_vehicle_id, len(path) AS chain_sales,
    earned::DOUBLE AS chain_revenue, looped AS has_loop
FROM (SELECT *, list_contains(path, onward) IS TRUE AS looped FROM walks)
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY vehicle_id)
