SELECT vin, count(*) AS row_count, count(DISTINCT kept_id) AS kept_count
FROM vehicle_entries
GROUP BY vin
HAVING row_count > 1
