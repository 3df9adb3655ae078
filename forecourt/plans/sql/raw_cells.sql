-- Every cell of every raw table as text, with its column's type.
SELECT 'raw_dealerships' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {value: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} FROM raw_dealerships)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'raw_salespeople' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {value: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} FROM raw_salespeople)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'raw_technicians' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {value: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} FROM raw_technicians)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'raw_customers' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {value: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} FROM raw_customers)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'raw_leads' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {value: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} FROM raw_leads)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'raw_vehicles' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {value: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} FROM raw_vehicles)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'raw_sales_transactions' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {value: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} FROM raw_sales_transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'raw_parts' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {value: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} FROM raw_parts)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'raw_service_orders' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {value: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} FROM raw_service_orders)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'raw_service_line_items' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {value: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} FROM raw_service_line_items)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'raw_payments' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {value: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} FROM raw_payments)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
