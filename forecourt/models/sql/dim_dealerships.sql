SELECT * FROM stg_dealerships
