-- Each list holds a model's row count, followed by the non-null count of each of its columns.
SELECT model_name,
    CASE model_name[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts' END AS layer,
    if(layer = 'marts', 'table', 'view') AS materialization,
    counts[1] AS row_count,
    (counts[1] * len(counts) - list_sum(counts))::BIGINT AS null_cells
FROM (
    SELECT 'stg_dealerships', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM stg_dealerships)
    UNION ALL
    SELECT 'stg_salespeople', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM stg_salespeople)
    UNION ALL
    SELECT 'stg_technicians', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM stg_technicians)
    UNION ALL
    SELECT 'stg_customers', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM stg_customers)
    UNION ALL
    SELECT 'stg_leads', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM stg_leads)
    UNION ALL
    SELECT 'stg_vehicles', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM stg_vehicles)
    UNION ALL
    SELECT 'stg_sales_transactions', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM stg_sales_transactions)
    UNION ALL
    SELECT 'stg_parts', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM stg_parts)
    UNION ALL
    SELECT 'stg_service_orders', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM stg_service_orders)
    UNION ALL
    SELECT 'stg_service_line_items', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM stg_service_line_items)
    UNION ALL
    SELECT 'stg_payments', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM stg_payments)
    UNION ALL
    SELECT 'int_customer_dedup', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM int_customer_dedup)
    UNION ALL
    SELECT 'int_service_order_totals', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM int_service_order_totals)
    UNION ALL
    SELECT 'int_vehicle_sale_status', [*COLUMNS(*)]
    FROM (SELECT count(*), count(COLUMNS(*)) FROM int_vehicle_sale_status)
    UNION ALL
    SELECT 'dim_dealerships', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM dim_dealerships)
    UNION ALL
    SELECT 'dim_salespeople', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM dim_salespeople)
    UNION ALL
    SELECT 'dim_technicians', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM dim_technicians)
    UNION ALL
    SELECT 'dim_parts', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM dim_parts)
    UNION ALL
    SELECT 'dim_customers', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM dim_customers)
    UNION ALL
    SELECT 'dim_vehicles', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM dim_vehicles)
    UNION ALL
    SELECT 'fct_service_line_items', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM fct_service_line_items)
    UNION ALL
    SELECT 'fct_sales_transactions', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM fct_sales_transactions)
    UNION ALL
    SELECT 'fct_service_orders', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM fct_service_orders)
    UNION ALL
    SELECT 'mart_sales_performance', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_sales_performance)
    UNION ALL
    SELECT 'mart_service_revenue', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM mart_service_revenue)
) AS counted (model_name, counts)
