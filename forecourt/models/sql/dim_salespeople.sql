SELECT * FROM stg_salespeople
