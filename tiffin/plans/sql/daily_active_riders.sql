-- Per UTC day: riders who delivered, deliveries, deliveries per rider.
SELECT CAST(order_date AS DATE) AS day, count(DISTINCT rider_id) AS active_riders, count(*) AS deliveries,
       count(*) / count(DISTINCT rider_id) AS deliveries_per_rider
FROM (SELECT DISTINCT * FROM fact_orders) f
WHERE rider_id IS NOT NULL AND order_date IS NOT NULL AND lower(trim(order_status)) = 'delivered'
GROUP BY 1
