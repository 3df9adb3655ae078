SELECT technician_id, service_month, count(*) AS order_count, sum(price)::DOUBLE AS revenue,
    count(ends) AS timed_orders,
    coalesce(sum(ends - starts), 0)::DOUBLE / 1000000 / 3600 AS booked_hours,
    sum(greatest(ends - greatest(starts, busy_until), 0))::DOUBLE / 1000000 / 3600 AS busy_hours
FROM (
    SELECT technician_id, date_trunc('month', started_at)::DATE AS service_month, price,
        epoch_us(started_at) AS starts, epoch_us(completed_at) AS ends,
        max(ends) OVER (
            PARTITION BY technician_id, service_month ORDER BY started_at, service_order_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS busy_until
    FROM completed_orders
    WHERE started_at IS NOT NULL
)
GROUP BY ALL
