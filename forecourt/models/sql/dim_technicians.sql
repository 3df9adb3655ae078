SELECT * FROM stg_technicians
