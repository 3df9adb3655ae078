-- Full names of the states the group trades in, with their postal codes.
SELECT *
FROM (VALUES
    ('CALIFORNIA', 'CA'), ('TEXAS', 'TX'), ('NEW YORK', 'NY'), ('FLORIDA', 'FL'),
    ('WASHINGTON', 'WA'), ('ILLINOIS', 'IL'), ('COLORADO', 'CO'), ('ARIZONA', 'AZ')
) AS listed (state_name, state_code)
