SELECT * REPLACE (
    if(trade_in_vehicle_id = '', NULL, trade_in_vehicle_id)::BIGINT AS trade_in_vehicle_id,
    regexp_replace(lower(trim(financing_type)), '^leasee$', 'lease') AS financing_type
)
FROM raw_sales_transactions
