SELECT 'likely_duplicate_customer' AS issue, customer_id AS entity_id, NULL::DOUBLE AS amount
FROM dim_customers WHERE is_likely_duplicate
UNION ALL
SELECT 'duplicate_vin', vehicle_id, NULL FROM dim_vehicles WHERE is_duplicate_vin
UNION ALL
SELECT 'vehicle_pricing', vehicle_id, NULL FROM dim_vehicles WHERE NOT is_valid_pricing
UNION ALL
SELECT 'part_pricing', part_id, NULL FROM dim_parts WHERE NOT is_valid_pricing
UNION ALL
SELECT 'salvage_certified', vehicle_id, NULL FROM audit_salvage_certified
UNION ALL
SELECT 'overpaid_' || reference_type, reference_id,
    (total_paid::DECIMAL(18, 2) - reference_total::DECIMAL(18, 2))::DOUBLE
FROM audit_overpayments
UNION ALL
SELECT 'line_arithmetic', line_item_id, (line_total::DECIMAL(18, 2) - expected_line_total::DECIMAL(18, 2))::DOUBLE
FROM audit_line_arithmetic
