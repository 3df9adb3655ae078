SELECT vin, row_count FROM repeated_vins_before_after
