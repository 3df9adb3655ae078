SELECT vehicle_id, count(*) AS completed_sale_count FROM completed_sales GROUP BY ALL HAVING completed_sale_count > 1
