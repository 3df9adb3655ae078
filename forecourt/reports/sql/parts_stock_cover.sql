SELECT part_id, part_number, coalesce(units, 0) AS units_used, coalesce(earned, 0)::DOUBLE AS revenue,
    if(quantity_on_hand >= 0, quantity_on_hand::BIGINT * 365 / units, NULL) AS days_of_cover
FROM dim_parts
LEFT JOIN (
    SELECT part_id, sum(quantity)::BIGINT AS units, sum(line_total::DECIMAL(18, 2)) AS earned
    FROM fct_service_line_items
    JOIN completed_orders USING (service_order_id)
    WHERE is_valid_line AND year(started_at) = 2025
    GROUP BY part_id
) USING (part_id)
