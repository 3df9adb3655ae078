"""Explicit schemas for the input tables.

Schema inference costs an extra pass over the data and would turn the zip code 00123 into 123. Columns that arrive
dirty (mileage, birth dates, optional keys, completion times) stay as strings until the staging layer parses them.
"""

RAW_SCHEMAS = {
    "raw_dealerships": (
        "dealership_id bigint, name string, address string, city string, state string, zip string, phone string, "
        "region string"
    ),
    "raw_salespeople": (
        "salesperson_id bigint, dealership_id bigint, first_name string, last_name string, email string, "
        "phone string, hire_date date"
    ),
    "raw_technicians": (
        "technician_id bigint, dealership_id bigint, first_name string, last_name string, "
        "certification_level string, hire_date date"
    ),
    "raw_customers": (
        "customer_id bigint, first_name string, last_name string, email string, phone string, address string, "
        "city string, state string, zip string, date_of_birth string, created_at timestamp_ntz"
    ),
    "raw_leads": (
        "lead_id bigint, customer_id string, source_channel string, campaign_name string, created_at timestamp_ntz, "
        "converted_flag boolean"
    ),
    "raw_vehicles": (
        "vehicle_id bigint, vin string, make string, model string, model_year int, trim string, color string, "
        "mileage string, condition string, acquisition_date date, list_price double, cost double, status string, "
        "title_status string, dealership_id bigint"
    ),
    "raw_sales_transactions": (
        "transaction_id bigint, vehicle_id bigint, customer_id bigint, salesperson_id bigint, dealership_id bigint, "
        "sale_date date, sale_price double, trade_in_vehicle_id string, financing_type string, sale_status string"
    ),
    "raw_parts": (
        "part_id bigint, part_number string, part_name string, category string, unit_cost double, "
        "unit_price double, quantity_on_hand int, dealership_id bigint"
    ),
    "raw_service_orders": (
        "service_order_id bigint, vehicle_id string, customer_id bigint, technician_id bigint, "
        "dealership_id bigint, started_at timestamp_ntz, completed_at string, odometer_reading int, status string, "
        "total_amount double"
    ),
    "raw_service_line_items": (
        "line_item_id bigint, service_order_id bigint, part_id string, line_type string, description string, "
        "quantity int, unit_price double, line_total double"
    ),
    "raw_payments": (
        "payment_id bigint, reference_type string, reference_id bigint, payment_date date, amount double, "
        "method string"
    ),
}

# The raw extracts plus manually labeled customer pairs, which train the matcher but feed no warehouse model.
INPUT_SCHEMAS = {
    **RAW_SCHEMAS,
    "match_reviews": (
        "review_id bigint, customer_id_a bigint, customer_id_b bigint, reviewed_at timestamp_ntz, same_person boolean"
    ),
}
