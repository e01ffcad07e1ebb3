-- Distinct fact rows with a delivery time outside 20 to 80 minutes.
SELECT order_id, restaurant_id, rider_id, delivery_time, order_status
FROM (SELECT DISTINCT * FROM fact_orders) f
WHERE delivery_time IS NOT NULL AND (delivery_time < 20 OR delivery_time > 80)
