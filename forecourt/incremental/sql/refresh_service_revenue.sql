WITH earlier AS (
    SELECT date_trunc('month', started_at)::DATE AS service_month, dealership_id, count(*) AS old_count
    FROM stg_service_orders SEMI JOIN completed_orders USING (service_order_id)
    WHERE coalesce(completed_at, started_at) < DATE '2025-12-01'
    GROUP BY ALL
)
SELECT m.*,
    if(old_count IS NULL, 'inserted', if(old_count = service_orders_count, 'unchanged', 'updated')) AS change_type
FROM mart_service_revenue m
LEFT JOIN earlier e
    ON e.service_month IS NOT DISTINCT FROM m.service_month AND e.dealership_id IS NOT DISTINCT FROM m.dealership_id
