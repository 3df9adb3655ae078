SELECT * FROM stg_sales_transactions ORDER BY sale_price DESC NULLS LAST, transaction_id LIMIT 20
