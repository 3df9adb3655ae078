SELECT *, sale_price::DECIMAL(18, 2) AS price FROM fct_sales_transactions WHERE sale_status = 'completed'
