SELECT * FROM raw_sales_transactions ANTI JOIN raw_salespeople USING (salesperson_id)
