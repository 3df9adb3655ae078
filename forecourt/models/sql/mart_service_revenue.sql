SELECT date_trunc('month', started_at)::DATE AS service_month, dealership_id,
    count(*) AS service_orders_count, sum(price)::DOUBLE AS total_service_revenue,
    (((200 * sum(price))::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_order_value
FROM completed_orders
GROUP BY ALL
