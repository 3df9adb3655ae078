SELECT *
FROM (
    SELECT 'staging' AS layer, service_order_id, started_at, completed_at FROM stg_service_orders
    UNION ALL
    SELECT 'mart', service_order_id, started_at, completed_at FROM fct_service_orders
)
WHERE completed_at < started_at
