SELECT service_order_id, total_amount, line_item_sum FROM audit_order_totals WHERE layer = 'mart'
