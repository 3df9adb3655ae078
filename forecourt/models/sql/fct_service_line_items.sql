SELECT
    * EXCLUDE (reason) REPLACE (
        (SELECT p.part_id FROM raw_parts p WHERE p.part_id = l.part_id) AS part_id,
        (quantity * unit_price::DECIMAL(28, 2))::DOUBLE AS line_total
    ),
    NOT (quantity <= 0 OR unit_price <= 0) AS is_valid_line
FROM line_verdicts l
WHERE reason IS NULL
