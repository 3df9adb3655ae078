SELECT row_number() OVER (ORDER BY abs(variance) DESC, service_order_id)::INTEGER AS place, *
FROM before_total_variance
QUALIFY place <= 5
