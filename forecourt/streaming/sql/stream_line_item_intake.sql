SELECT coalesce(reason, if(quantity > 0 AND unit_price > 0, 'valid', 'invalid')) AS outcome, count(*) AS line_count,
    coalesce(sum(quantity * unit_price::DECIMAL(28, 2)), 0)::DOUBLE AS amount,
    count(*) FILTER (part_id IN (SELECT part_id FROM raw_parts)) AS known_part_lines
FROM line_verdicts
GROUP BY outcome
