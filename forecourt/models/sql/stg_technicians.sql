SELECT * FROM raw_technicians
