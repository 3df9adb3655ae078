SELECT *, NOT (unit_cost <= 0 OR unit_price <= 0 OR unit_price < unit_cost) AS is_valid_pricing,
    quantity_on_hand >= 0 AS is_valid_quantity
FROM stg_parts
