SELECT transaction_id, sale_price, lead_id, source_channel, campaign_name,
    (sale_date - created_at::DATE)::INTEGER AS days_to_sale
FROM completed_sales s
LEFT JOIN stg_leads l ON l.customer_id = s.customer_id AND sale_date - created_at::DATE BETWEEN 0 AND 90
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC, lead_id DESC) = 1
