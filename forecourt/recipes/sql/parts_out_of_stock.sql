SELECT * FROM stg_parts WHERE quantity_on_hand <= 0
