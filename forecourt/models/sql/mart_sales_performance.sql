SELECT date_trunc('month', sale_date)::DATE AS sale_month, dealership_id, salesperson_id,
    count(*) AS vehicles_sold, sum(price)::DOUBLE AS total_revenue,
    (((200 * sum(price))::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_sale_price
FROM completed_sales
GROUP BY ALL
