SELECT service_order_id, total_amount AS recorded_total, line_item_sum, variance
FROM audit_order_totals
WHERE layer = 'staging'
